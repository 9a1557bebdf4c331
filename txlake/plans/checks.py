"""Validation and data-quality reports over the four feeds.

All of them start from ``flagged_rows`` (every feed row derived and given
its first failing reason) or from the clean rows conformed to silver's
columns, before any collapsing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import AMOUNT_CEILING, FEEDS

# Days a transaction may predate its export file before it counts as a late arrival.
LATE_DAYS = 30
from txlake.functions.parsing import parse_amount
from txlake.operators import profiling, validation
from txlake.operators.cleaning import transaction_key
from txlake.operators.conform import SILVER_COLUMNS
from txlake.plans import sqlbase as q
from txlake.plans.feeds import clean_rows, derived_rows, flagged_rows, raw_union, run_clock


def flag_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its derived values and first failing reason."""
    return flagged_rows(spark, tables_dir).select(
        "source_system", "_source_file", "time_raw", "amount_raw", "amount", "id", "transaction_key", "reject_reason")


def flag_rejects_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older rules, counted per source and reason (NULL reason = clean)."""
    rows = validation.flag_rejects(derived_rows(spark, tables_dir), validation.numeric_reject_rules(AMOUNT_CEILING))
    return rows.groupBy("source_system", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.reconcile_sources(flagged_rows(spark, tables_dir), [f.source_system for f in FEEDS])


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = flagged_rows(spark, tables_dir)
    return validation.reason_counts(flagged.filter(F.col("reject_reason").isNotNull()))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of every feed in the 18 silver columns, repeats kept."""
    return clean_rows(spark, tables_dir)


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.key_cardinality(clean_rows(spark, tables_dir))


def key_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.key_cardinality_approx(clean_rows(spark, tables_dir))


def duplicate_key_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the strict silver gate would fail on, with copies and files."""
    return validation.duplicate_keys(clean_rows(spark, tables_dir))


def population_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.fill_rates(clean_rows(spark, tables_dir), SILVER_COLUMNS)


def amount_ceiling_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A data-driven amount ceiling: the 0.999 quantile of |amount| per source and overall."""
    amounts = raw_union(spark, tables_dir, ["amount"]).select(
        "source_system", F.abs(parse_amount("amount")).alias("abs_amount")).filter(F.col("abs_amount").isNotNull())
    return profiling.quantile_ceiling(amounts, "abs_amount")


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean business content present in more than one source."""
    return profiling.cross_source_duplicates(clean_rows(spark, tables_dir), transaction_key(None))


def reject_trend_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.reject_trend_by_file(flagged_rows(spark, tables_dir))


def source_lineage(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Rows per source and export file, all stamped with the run's one load time."""
    load_time = F.lit(clock or run_clock()).cast("timestamp")
    rows = raw_union(spark, tables_dir, ["_source_file"])
    return rows.groupBy("source_system", "_source_file").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "ingested_at", load_time)


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: rows dated more than 30 days before the file landed, or after it.

    Sizes the lateness the incremental job must accept and points at stale or mis-dated exports.
    """
    return profiling.late_arrivals(flagged_rows(spark, tables_dir), LATE_DAYS)


def reject_rate_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of quarantined rows per cleaned card scheme and city, to spot a sender variant that drives rejects."""
    return profiling.reject_rate_by_label(flagged_rows(spark, tables_dir))


def content_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per content key over all feed rows, clean or not."""
    return derived_rows(spark, tables_dir).groupBy("transaction_key", "source_system").agg(
        F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REJECT_FLAGS_SQL = f"""{q.FEED_CTES}
SELECT source_system, _source_file, time_raw, amount_raw, amount, id, transaction_key, reject_reason FROM flagged_rows"""

OLDER_REJECT_COUNTS_SQL = f"""{q.FEED_CTES}
SELECT source_system, reason AS reject_reason, count(*) AS rows FROM (
  SELECT source_system,
    CASE WHEN time_raw IS NOT NULL AND time_raw <> '' AND transaction_date IS NULL THEN 'invalid_time'
         WHEN amount_raw IS NOT NULL AND NOT regexp_full_match(amount_raw, '{q.NUMBER_RE}') THEN 'non_numeric_amount'
         WHEN amount_raw IS NOT NULL AND CAST(trim(amount_raw) AS FLOAT) > CAST({AMOUNT_CEILING} AS FLOAT)
           THEN 'amount_out_of_range' END AS reason
  FROM flagged_rows) GROUP BY source_system, reason"""

SOURCE_RECONCILIATION_SQL = f"""{q.FEED_CTES}
SELECT COALESCE(source_system, 'TOTAL') AS source_system, count(*) AS bronze_rows,
       count(CASE WHEN reject_reason IS NULL THEN 1 END) AS clean_rows, count(CASE WHEN reject_reason IS NOT NULL THEN 1 END) AS rejected_rows
FROM flagged_rows GROUP BY ROLLUP (source_system)"""

REJECT_REASON_COUNTS_SQL = f"""{q.FEED_CTES}
SELECT reject_reason, count(*) AS rows FROM flagged_rows WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

KEY_CARDINALITY_SQL = f"""{q.CLEAN_CTES}
SELECT source_system, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT transaction_key) AS distinct_keys FROM clean_rows GROUP BY source_system"""

REPEATED_KEYS_SQL = f"""{q.CLEAN_CTES}
SELECT transaction_key, any_value(source_system) AS source_system, count(*) AS copies,
       count(DISTINCT _source_file) AS files FROM clean_rows GROUP BY transaction_key HAVING count(*) > 1"""

FILL_RATES_SQL = q.CLEAN_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT source_system, '{c}' AS column_name, count(*) AS rows, "
    f"{'count(*)' if c == 'ingested_at' else f'count({c})'} AS filled_rows, "
    f"{'count(*)' if c == 'ingested_at' else f'count({c})'} / count(*) AS fill_rate "
    f"FROM clean_rows GROUP BY source_system" for c in SILVER_COLUMNS)

CROSS_SOURCE_CONTENT_SQL = f"""{q.CLEAN_CTES}
SELECT content_key, count(DISTINCT source_system) AS sources, count(*) AS rows FROM (
  SELECT source_system, sha256(concat_ws('||', CAST(id AS VARCHAR), status, card_type, city,
         CAST(transaction_date AS VARCHAR), CAST(hour AS VARCHAR), CAST(minute AS VARCHAR),
         CAST(second AS VARCHAR), CAST(amount AS VARCHAR))) AS content_key FROM clean_rows)
GROUP BY content_key HAVING count(DISTINCT source_system) >= 2"""

REJECTS_PER_FILE_SQL = f"""{q.FEED_CTES}
SELECT source_system, _source_file, count(*) AS rows, count(CASE WHEN reject_reason IS NOT NULL THEN 1 END) AS rejected_rows,
       count(CASE WHEN reject_reason = 'invalid_time' THEN 1 END) AS invalid_time, count(CASE WHEN reject_reason = 'missing_amount' THEN 1 END) AS missing_amount,
       count(CASE WHEN reject_reason = 'amount_out_of_range' THEN 1 END) AS amount_out_of_range,
       count(CASE WHEN reject_reason = 'missing_id' THEN 1 END) AS missing_id
FROM flagged_rows GROUP BY source_system, _source_file"""

CONTENT_KEY_COUNTS_SQL = f"""{q.FEED_CTES}
SELECT transaction_key, source_system, count(*) AS rows FROM flagged_rows GROUP BY transaction_key, source_system"""

LATE_ARRIVALS_SQL = f"""{q.FEED_CTES}
SELECT source_system, _source_file, count(*) AS rows, count(transaction_date) AS dated_rows,
       count(CASE WHEN date_diff('day', transaction_date, landed) > {LATE_DAYS} THEN 1 END) AS late_rows,
       count(CASE WHEN date_diff('day', transaction_date, landed) < 0 THEN 1 END) AS future_rows,
       CAST(max(date_diff('day', transaction_date, landed)) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS landed FROM flagged_rows)
GROUP BY source_system, _source_file"""

REJECT_RATE_BY_LABEL_SQL = f"""{q.FEED_CTES}
SELECT 'card_type' AS dimension, card_type AS value, count(*) AS rows,
       count(reject_reason) AS rejected_rows, {q.pct('count(reject_reason)', 'count(*)')} AS reject_rate_pct
FROM flagged_rows GROUP BY card_type
UNION ALL
SELECT 'city', city, count(*), count(reject_reason), {q.pct('count(reject_reason)', 'count(*)')}
FROM flagged_rows GROUP BY city"""
