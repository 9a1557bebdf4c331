"""Row-level cleaning of the transaction feeds.

Each feed is first staged into one canonical raw shape (``stage_feed``);
``derive`` then tags the source, cleans the labels, parses time, amount and
id, flags debts and computes the content key over the union of all staged
feeds. Both are projections, so they run inside the scans' stage without
any shuffle, however large the feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import CARD_TYPE_LABELS, CITY_LABELS, MONEY, STATUS_LABELS, FeedSpec
from txlake.functions.keys import content_key
from txlake.functions.labels import lookup_label
from txlake.functions.parsing import parse_amount, parse_int, parse_wall_clock

# Columns produced by ``derive``, in order.
DERIVED_COLUMNS = (
    "source_system", "_source_file", "bronze_ingested_at", "ingested_at",
    "status_raw", "card_type_raw", "city_raw", "time_raw", "amount_raw", "id_raw",
    "status", "card_type", "city", "transaction_date", "hour", "minute", "second",
    "amount", "id", "is_debt", "transaction_key",
    "field", "discount_raw", "balance_before_raw", "is_weekend_raw", "fees_raw",
)

# Business values that make up the content key, in key order (after the source).
KEY_VALUES = ("id", "status", "card_type", "city", "transaction_date", "hour", "minute", "second", "amount")


def trim_all_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from every string column, in one projection."""
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def debt_flag(amount: Column) -> Column:
    """True for a negative amount, false otherwise, NULL for a NULL amount."""
    return amount < 0


def debt_signed(amount: Column) -> Column:
    """The amount itself when negative, else NULL, as a double."""
    return F.when(amount < 0, amount.cast(T.DoubleType()))


def debt_magnitude(amount: Column) -> Column:
    """Minus the amount when negative, else 0.00 (NULL amounts too)."""
    return F.when(amount < 0, -amount).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)


def transaction_key(source_system: Column | None = None) -> Column:
    """Content key of a derived row: its source (unless None) and cleaned business values."""
    values = [F.col(c) for c in KEY_VALUES]
    return content_key(*([source_system] if source_system is not None else []), *values)


# Canonical raw shape every feed is staged into before derivation.
STAGED_COLUMNS = ("source_system", "_source_file", "bronze_ingested_at", "status_raw", "card_type_raw", "city_raw",
                  "time_raw", "amount_raw", "id_raw", "id_int", "field", "discount_raw", "balance_before_raw",
                  "is_weekend_raw", "fees_raw")


def _typed(spec: FeedSpec, column: str | None, data_type: T.DataType) -> Column:
    if column is None or not spec.has(column):
        return F.lit(None).cast(data_type)
    return F.col(column).cast(data_type)


def stage_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """A feed in the canonical raw shape (``STAGED_COLUMNS``): renames and typed NULLs only."""
    int_id = isinstance(spec.schema["id"].dataType, T.IntegerType)
    return raw.select(
        F.lit(spec.source_system).alias("source_system"),
        F.col("_source_file"),
        F.col("ingested_at").alias("bronze_ingested_at"),
        F.col("status").alias("status_raw"),
        F.col("card_type").alias("card_type_raw"),
        F.col("city").alias("city_raw"),
        F.col("time").alias("time_raw"),
        F.col("amount").alias("amount_raw"),
        F.col("id").cast(T.StringType()).alias("id_raw"),
        (F.col("id") if int_id else F.lit(None).cast(T.IntegerType())).alias("id_int"),
        _typed(spec, "field", T.IntegerType()).alias("field"),
        _typed(spec, "discount", T.IntegerType()).alias("discount_raw"),
        _typed(spec, "balance_before", T.IntegerType()).alias("balance_before_raw"),
        _typed(spec, "is_weekend", T.StringType()).alias("is_weekend_raw"),
        _typed(spec, spec.silver_source("fees"), T.IntegerType()).alias("fees_raw"),
    )


def parse_feed_time(feeds: Iterable[FeedSpec]) -> Column:
    """Wall-clock timestamp of ``time_raw`` in the format of the row's own source."""
    by_format: dict[str, list[str]] = {}
    for f in feeds:
        by_format.setdefault(f.time_format, []).append(f.source_system)
    expr = None
    for fmt, sources in by_format.items():
        cond = F.col("source_system").isin(*sources)
        parsed = parse_wall_clock(F.col("time_raw"), fmt)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def derive(staged: DataFrame, feeds: Iterable[FeedSpec], clock: dt.datetime | Column,
           status_map: Mapping[str, str] = STATUS_LABELS,
           card_map: Mapping[str, str] = CARD_TYPE_LABELS,
           city_map: Mapping[str, str] = CITY_LABELS) -> DataFrame:
    """Clean, parse and key staged feed rows; one output row per input row, repeats kept.

    ``clock`` is the run's load time, shared by every row of the run (a
    column such as ``current_timestamp()`` in a stream, where each micro-batch
    has its own). The expressions are built once for all feeds, whatever their number.
    """
    load_time = clock if isinstance(clock, Column) else F.lit(clock).cast(T.TimestampType())
    parsed = staged.select(
        "*",
        load_time.alias("ingested_at"),
        lookup_label("status_raw", status_map).alias("status"),
        lookup_label("card_type_raw", card_map).alias("card_type"),
        lookup_label("city_raw", city_map).alias("city"),
        parse_feed_time(feeds).alias("transaction_ts"),
        parse_amount("amount_raw").alias("amount"),
        F.coalesce(F.col("id_int"), parse_int("id_raw")).alias("id"),
    ).select(
        "*",
        F.to_date("transaction_ts").alias("transaction_date"),
        F.hour("transaction_ts").alias("hour"),
        F.minute("transaction_ts").alias("minute"),
        F.second("transaction_ts").alias("second"),
        debt_flag(F.col("amount")).alias("is_debt"),
    )
    return parsed.withColumn("transaction_key", transaction_key(F.col("source_system"))).select(*DERIVED_COLUMNS)
