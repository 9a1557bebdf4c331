"""Validation, quarantine and integrity checks.

Rules are an ordered list of ``(reason, condition)``; a row gets the first
reason whose condition holds. Reports are DataFrames built with one
aggregation each; gates raise on top of a report, and only ever bring a
scalar or a handful of rows back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import AMOUNT_CEILING
from txlake.functions.parsing import is_ascii_number


class GateError(ValueError):
    """An integrity gate failed; nothing was written."""


@dataclass(frozen=True)
class Rule:
    reason: str
    condition: Column


def time_unparsed() -> Column:
    """Raw time present (not NULL, not '') but not understood."""
    return F.col("time_raw").isNotNull() & (F.col("time_raw") != "") & F.col("transaction_date").isNull()


def reject_rules(ceiling: Decimal = AMOUNT_CEILING) -> list[Rule]:
    """Current rules, in priority order."""
    return [
        Rule("invalid_time", time_unparsed()),
        Rule("missing_amount", F.col("amount").isNull()),
        Rule("amount_out_of_range", F.abs(F.col("amount")) > F.lit(ceiling)),
        Rule("missing_id", F.col("id").isNull()),
    ]


def numeric_reject_rules(ceiling: Decimal = AMOUNT_CEILING) -> list[Rule]:
    """Older rules: a NULL amount or id passes; only an upper bound on the float amount."""
    as_float = F.col("amount_raw").try_cast(T.FloatType())
    numeric = is_ascii_number("amount_raw")
    return [
        Rule("invalid_time", time_unparsed()),
        Rule("non_numeric_amount", F.col("amount_raw").isNotNull() & ~numeric),
        Rule("amount_out_of_range", numeric & (as_float > F.lit(float(ceiling)).cast(T.FloatType()))),
    ]


REJECT_REASONS = ("invalid_time", "missing_amount", "amount_out_of_range", "missing_id")


def flag_rejects(df: DataFrame, rules: list[Rule], column: str = "reject_reason") -> DataFrame:
    """Add the first failing rule's reason, or NULL for a clean row."""
    expr = None
    for rule in rules:
        expr = F.when(rule.condition, F.lit(rule.reason)) if expr is None else expr.when(rule.condition, F.lit(rule.reason))
    return df.withColumn(column, expr)


def for_every_source(counts: DataFrame, sources: list[str]) -> DataFrame:
    """``counts`` with a row of zeros for each source that has none."""
    named = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sources))).alias("source_system"))
    return named.join(counts, "source_system", "left").fillna(0)


def reconcile_sources(flagged: DataFrame, sources: list[str], total_label: str = "TOTAL") -> DataFrame:
    """Per source, also one without rows, and in total: input, clean and rejected rows, in one pass over the rows."""
    counts = flagged.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("clean_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"))
    agg = for_every_source(counts, sources).rollup("source_system").agg(
        *[F.sum(c).alias(c) for c in ("bronze_rows", "clean_rows", "rejected_rows")], F.grouping("source_system").alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("source_system")).alias("source_system"),
                      "bronze_rows", "clean_rows", "rejected_rows")


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def key_cardinality(clean: DataFrame) -> DataFrame:
    """Per source: rows, exact distinct ids and exact distinct content keys."""
    return clean.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("transaction_key").alias("distinct_keys"))


def key_cardinality_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact rows and HyperLogLog++ estimates of distinct ids and keys (capped at rows)."""
    agg = clean.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("ids"),
        F.approx_count_distinct("transaction_key", rsd).alias("keys"))
    return agg.select("source_system", "rows",
                      F.least("ids", "rows").alias("approx_distinct_ids"),
                      F.least("keys", "rows").alias("approx_distinct_keys"))


def duplicate_keys(clean: DataFrame, key: str = "transaction_key") -> DataFrame:
    """Keys occurring more than once, with their copies and the number of files they came in."""
    return (clean.groupBy(key, "source_system")  # a content key holds its source
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("_source_file").alias("files"))
            .filter(F.col("copies") > 1))


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise ``GateError`` when a key value occurs more than once."""
    repeated = df.groupBy(key).count().filter(F.col("count") > 1).count()
    if repeated:
        raise GateError(f"{repeated} {key} values occur more than once in {what}")


def row_parity(left_rows: int, right_rows: int, names: tuple[str, str]) -> None:
    """Raise ``GateError`` when two row counts differ (join fan-out or lost rows)."""
    if left_rows != right_rows:
        raise GateError(f"{names[0]} has {left_rows} rows but {names[1]} has {right_rows}")


def null_key_report(fact: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Per foreign key: how many fact rows have it NULL. One aggregation, then unpivot."""
    counts = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k, _ in keys])
    long = counts.unpivot([], [k for k, _ in keys], "foreign_key", "null_rows")
    dims = F.create_map(*[F.lit(x) for kd in keys for x in kd])
    return long.select("foreign_key", dims[F.col("foreign_key")].alias("dimension"),
                       F.col("null_rows").cast(T.LongType()).alias("null_rows"))
