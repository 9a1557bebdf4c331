"""Data-quality profiles of the feeds and of silver.

Profiles of a label column aggregate the raw values first and apply the
cleaning expression to the distinct values only, so the per-row work is a
map-side partial count no matter how often a value repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import MONEY
from txlake.functions.keys import percent
from txlake.operators.validation import REJECT_REASONS
from txlake.sources.tables import shared_dir


def value_counts(df: DataFrame, column: str, value_name: str) -> DataFrame:
    """Rows per distinct value (NULL is a value): ``value_name``, ``rows``."""
    return df.groupBy(F.col(column).alias(value_name)).agg(F.count(F.lit(1)).alias("rows"))


def cleaned_value_counts(df: DataFrame, column: str, raw_name: str, clean_name: str,
                         clean: Callable[[Column], Column]) -> DataFrame:
    """Rows per distinct raw value, with the cleaned value computed once per distinct value."""
    return value_counts(df, column, raw_name).select(raw_name, clean(F.col(raw_name)).alias(clean_name), "rows")


def labelled_value_counts(df: DataFrame, cleaners: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For several columns at once: ``column_name``, ``raw_value``, ``cleaned_value``, ``rows``."""
    names = list(cleaners)
    args = ", ".join(f"'{c}', `{c}`" for c in names)
    stacked = df.select(F.expr(f"stack({len(names)}, {args}) as (column_name, raw_value)"))
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = None
    for name, clean in cleaners.items():
        branch = clean(F.col("raw_value"))
        cleaned = (F.when(F.col("column_name") == name, branch) if cleaned is None
                   else cleaned.when(F.col("column_name") == name, branch))
    return counts.select("column_name", "raw_value", cleaned.alias("cleaned_value"), "rows")


def distinct_values(df: DataFrame, cleaners: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Distinct raw and cleaned values per column: ``column_name``, ``stage``, ``value``."""
    counts = labelled_value_counts(df, cleaners)
    raw = counts.select("column_name", F.lit("raw").alias("stage"), F.col("raw_value").alias("value"))
    clean = counts.select("column_name", F.lit("clean").alias("stage"), F.col("cleaned_value").alias("value"))
    return raw.unionByName(clean.distinct())


def fill_rates(rows: DataFrame, columns: list[str], by: str = "source_system") -> DataFrame:
    """Per group and column: rows, non-NULL rows and their share, from one aggregation."""
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                               *[F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{c}', filled_{i}" for i, c in enumerate(columns))
    long = agg.select(by, "rows", F.expr(f"stack({len(columns)}, {stacked}) as (column_name, filled_rows)"))
    return long.select(by, "column_name", "rows", F.col("filled_rows").cast("long").alias("filled_rows"),
                       (F.col("filled_rows") / F.col("rows")).cast(T.DoubleType()).alias("fill_rate"))


def _segment(n: Column, i: Column, k: int) -> tuple[Column, Column]:
    """0-based start and length of part ``i`` when a string of length ``n`` is cut into ``k + 1`` even parts."""
    base = F.floor(n / F.lit(k + 1)).cast("int")
    rem = (n % F.lit(k + 1)).cast("int")
    start = i * base + F.least(i, rem)
    length = base + F.when(i < rem, F.lit(1)).otherwise(F.lit(0))
    return start, length


def near_duplicates(member_rows: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of members of the same dimension within ``max_distance`` edits (Levenshtein, code points).

    Candidates come from a segment filter: cut a name into ``k + 1`` parts; a
    name within ``k`` edits of it contains one of those parts unchanged, moved
    by at most ``k`` positions. Each name is indexed by its parts and probes
    at most ``(2k+1)^2 (k+1)`` substrings, whatever its length, so the work per
    name is constant and the candidate set is complete. Names of ``k`` or fewer
    characters are all within ``k`` edits of each other and are paired directly.
    Candidates are verified with Spark's ``levenshtein``.
    """
    k = max_distance
    # The member list feeds three branches below; pin it once in the shared checkpoint folder.
    shared_dir(member_rows.sparkSession)
    names = member_rows.select("dimension", F.col("member_name").alias("name"),
                               F.length("member_name").alias("n")).checkpoint()
    indexed = (names.filter(F.col("n") > k)
               .select("dimension", "name", "n", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("i")))
    start, length = _segment(F.col("n"), F.col("i"), k)
    indexed = indexed.select("dimension", "n", "i", F.substr("name", start + 1, length).alias("seg"),
                             F.col("name").alias("member_a"))
    probes = (names.select("dimension", "name", F.col("n").alias("m"),
                           F.explode(F.sequence(F.greatest(F.col("n") - k, F.lit(k + 1)), F.col("n") + k)).alias("n"))
              .filter(F.col("n") <= F.col("m") + k)
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("i"))
              .select("*", F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("d")))
    p_start, p_len = _segment(F.col("n"), F.col("i"), k)
    probes = (probes.select("*", (p_start + F.col("d")).alias("at"), p_len.alias("len"))
              .filter((F.col("at") >= 0) & (F.col("at") + F.col("len") <= F.col("m")))
              .select("dimension", "n", "i", F.substr("name", F.col("at") + 1, F.col("len")).alias("seg"),
                      F.col("name").alias("member_b")))
    matched = indexed.join(probes, ["dimension", "n", "i", "seg"]).filter(F.col("member_a") != F.col("member_b"))
    long_pairs = matched.select("dimension", F.least("member_a", "member_b").alias("member_a"),
                                F.greatest("member_a", "member_b").alias("member_b"))
    short = names.filter(F.col("n") <= k)
    short_pairs = (short.select("dimension", F.col("name").alias("member_a"))
                   .join(short.select("dimension", F.col("name").alias("member_b")), "dimension")
                   .filter(F.col("member_a") < F.col("member_b")))
    pairs = long_pairs.unionByName(short_pairs).distinct()
    dist = F.levenshtein("member_a", "member_b", k)
    return (pairs.select("dimension", "member_a", "member_b", dist.alias("distance"))
            .filter((F.col("distance") >= 1) & (F.col("distance") <= k))
            .withColumn("distance", F.col("distance").cast("int")))


def quantile_ceiling(values: DataFrame, value: str, q: float = 0.999, accuracy: int = 10_000,
                     by: str = "source_system", total_label: str = "ALL") -> DataFrame:
    """Per group and overall (one pass, rollup): exact row count and an approximate ``q`` quantile.

    The estimate is an actual value whose rank is within ``rows / accuracy`` of ``q * rows``.
    """
    agg = values.rollup(by).agg(F.count(F.lit(1)).alias("rows"),
                                F.percentile_approx(value, q, accuracy).alias("ceiling"),
                                F.grouping(by).alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
                      "rows", F.col("ceiling").cast(MONEY).alias("ceiling"))


def cross_source_duplicates(clean: DataFrame, content_key: Column) -> DataFrame:
    """Business content found in more than one source: ``content_key``, ``sources``, ``rows``."""
    return (clean.select(content_key.alias("content_key"), "source_system")
            .groupBy("content_key")
            .agg(F.count_distinct("source_system").alias("sources"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("sources") >= 2))


def reject_trend_by_file(flagged: DataFrame) -> DataFrame:
    """Per source and export file: rows, rejected rows and the count for each reason."""
    return flagged.groupBy("source_system", "_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS])


def outside_allowlist(counts: DataFrame, value: str, allowed: tuple[str, ...]) -> DataFrame:
    """Values (never NULL) not in ``allowed``, with their summed row counts."""
    return (counts.filter(F.col(value).isNotNull() & ~F.col(value).isin(*allowed))
            .groupBy(value).agg(F.sum("rows").cast("long").alias("rows")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(flagged: DataFrame, late_days: int = 30) -> DataFrame:
    """Per source and export file: rows, rows with a parsed date, rows dated more than ``late_days``
    before the file's landing date (UTC), rows dated after it, and the largest lag in days."""
    landed = utc_date(F.col("bronze_ingested_at"))
    lag = F.datediff(landed, F.col("transaction_date"))
    return flagged.groupBy("source_system", "_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_date").alias("dated_rows"),
        F.count_if(lag > late_days).alias("late_rows"),
        F.count_if(lag < 0).alias("future_rows"),
        F.max(lag).alias("max_lag_days"))


def reject_rate_by_label(flagged: DataFrame, columns: tuple[str, ...] = ("card_type", "city")) -> DataFrame:
    """Per cleaned value of each column: rows, rejected rows and the rejected share in percent."""
    args = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = flagged.select("reject_reason", F.expr(f"stack({len(columns)}, {args}) as (dimension, value)"))
    agg = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"))
    return agg.withColumn("reject_rate_pct", percent(F.col("rejected_rows"), F.col("rows")))
