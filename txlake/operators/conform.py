"""Fixed output shapes: the silver table and the reject table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import MONEY
from txlake.functions.parsing import parse_bool
from txlake.operators.cleaning import debt_flag, transaction_key

SILVER_SCHEMA = T.StructType([
    T.StructField("transaction_key", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("is_debt", T.BooleanType()),
    T.StructField("fees", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("balance_before", MONEY),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

REJECT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("id", T.IntegerType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("is_debt", T.BooleanType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("transaction_key", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("field", T.IntegerType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("balance_before", T.IntegerType()),
    T.StructField("is_weekend", T.StringType()),
])

REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]


def conform_silver(derived: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 18 silver columns, in order and typed (plus ``keep``); optional columns a feed lacks are typed NULLs."""
    return derived.select(
        "transaction_key", "source_system", "id", "status", "card_type", "city",
        "transaction_date", "hour", "minute", "second", "amount", "is_debt",
        F.col("fees_raw").cast(MONEY).alias("fees"),
        F.col("discount_raw").cast(MONEY).alias("discount"),
        F.col("balance_before_raw").cast(MONEY).alias("balance_before"),
        parse_bool("is_weekend_raw").alias("is_weekend"),
        "_source_file", "ingested_at", *keep,
    )


def to_reject_shape(rejected: DataFrame) -> DataFrame:
    """Rejected rows in the reject table's 20 columns: cleaned labels, raw time, derived values."""
    return rejected.select(
        "status", F.col("time_raw").alias("time"), "card_type", "city", "amount", "id",
        "_source_file", "ingested_at", "transaction_date", "hour", "minute", "second", "is_debt",
        "source_system", "transaction_key", "reject_reason", "field",
        F.col("discount_raw").alias("discount"), F.col("balance_before_raw").alias("balance_before"),
        F.col("is_weekend_raw").alias("is_weekend"),
    )


def rejected_as_derived(rejects: DataFrame) -> DataFrame:
    """Rows of the reject table under the names that the rules and ``conform_silver`` read."""
    return rejects.withColumnsRenamed({"time": "time_raw", "discount": "discount_raw", "balance_before": "balance_before_raw",
                                       "is_weekend": "is_weekend_raw"}).withColumn("fees_raw", F.lit(None).cast(MONEY))


#: Columns of silver that ``pack`` leaves out, since its other columns tell them.
_TOLD = ("transaction_date", "hour", "minute", "second", "is_debt")
_DAY = 24 * 60 * 60


def pack(silver: DataFrame) -> DataFrame:
    """Silver's columns (and any others) in as few bytes as they need, for a shuffle of all rows.

    A content key's hexadecimal digits do not compress, so it goes as its 32 bytes; date and clock go as one number.
    Texts come last: they shift what follows them, and rows that differ in fewer places compress better.
    """
    clock = F.unix_date("transaction_date").cast("long") * _DAY + F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second")
    packed = silver.withColumns({"transaction_key": F.unhex("transaction_key"), "_clock": clock}).drop(*_TOLD)
    texts = [c for c, kind in packed.dtypes if kind == "string"]
    return packed.select(*[c for c in packed.columns if c not in texts], *texts)


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows as they were before ``pack``."""
    of_day = F.pmod("_clock", F.lit(_DAY))
    return packed.withColumns({
        "transaction_key": F.lower(F.hex("transaction_key")),
        "transaction_date": F.date_from_unix_date(((F.col("_clock") - of_day) / _DAY).cast("int")),
        "hour": F.floor(of_day / 3600).cast("int"), "minute": F.floor(of_day % 3600 / 60).cast("int"), "second": (of_day % 60).cast("int"),
        "is_debt": debt_flag(F.col("amount"))}).select(*columns)


def collapse_repeats(silver: DataFrame, prefer: tuple[Column | str, ...] = ("_source_file",), known: DataFrame | None = None) -> DataFrame:
    """One silver row per ``transaction_key``: the copy first in ``prefer`` order (deterministic); none for the keys of ``known``.

    Planned as a per-key ``row_number() = 1``: Spark limits each key to one row
    on the map side before the shuffle, so a key repeated very often (even a
    large share of all rows) is collapsed before it reaches a single task.
    """
    w = Window.partitionBy("transaction_key").orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in prefer])
    one = pack(silver).withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1)
    if known is not None:
        one = one.join(known.select(F.unhex("transaction_key").alias("transaction_key")), "transaction_key", "left_anti")
    return unpack(one, silver.columns)


def collapse_content(silver: DataFrame, prefer: tuple[Column | str, ...] = ("_source_file",), known: DataFrame | None = None) -> DataFrame:
    """``collapse_repeats`` for rows whose key is that of their content, as cleaning gives it.

    Such a key can be worked out again, so only its first 16 bytes are shuffled. They tell contents apart: among 10^12
    rows, the chance that any two different ones agree in them is below 10^-14.
    """
    def halved(rows: DataFrame) -> DataFrame:
        return rows.withColumn("transaction_key", F.substring("transaction_key", 1, 32))

    one = collapse_repeats(halved(silver), prefer, None if known is None else halved(known))
    return one.withColumn("transaction_key", transaction_key(F.col("source_system")))


def collapsed_clean(flagged: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Clean rows in silver's columns, one per content key (the first file's clean copy), without the keys of ``known``.

    The reject filter is applied after the per-key window: Spark cannot push a
    filter on a non-key column below a window, so each row is parsed once
    instead of once for the filter and again for the columns. Rejected rows
    (a few percent) ride along to the window and are dropped there.
    """
    shaped = conform_silver(flagged, keep=("reject_reason",))
    one = collapse_content(shaped, prefer=(F.col("reject_reason").isNotNull(), "_source_file"), known=known)
    return one.filter(F.col("reject_reason").isNull()).drop("reject_reason")
