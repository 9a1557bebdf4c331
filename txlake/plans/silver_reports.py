"""Reports and dimension views over collapsed silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import FEEDS
from txlake.operators import dimensions, profiling, reports
from txlake.operators.facts import build_fact, build_fact_with_surrogate
from txlake.plans import sqlbase as q
from txlake.plans.feeds import clean_rows, collapsed_silver, flagged_rows
from txlake.plans.gold import PRIOR_TABLES
from txlake.sources.tables import TableDir, Warehouse, shared_dir

TEHRAN, SUCCESS, FAIL = "Tehran", "Success", "Fail"
EXTRA_SOURCE = "trx_extra_10k"


def amount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_by_category(collapsed_silver(spark, tables_dir))


def city_amount_and_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_amount_and_debt(collapsed_silver(spark, tables_dir))


def debt_total_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_by_category(collapsed_silver(spark, tables_dir)).select("dimension", "value", "total_debt")


def debt_avg_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_by_category(collapsed_silver(spark, tables_dir)).select("dimension", "value", "avg_debt")


def count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(collapsed_silver(spark, tables_dir), "city")


def segment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_count(collapsed_silver(spark, tables_dir, city=TEHRAN), TEHRAN, SUCCESS)


def segment_avg_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_avg_debt(collapsed_silver(spark, tables_dir, city=TEHRAN), TEHRAN, (SUCCESS, FAIL))


def filter_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = reports.filter_equal(collapsed_silver(spark, tables_dir, city=TEHRAN), {"city": TEHRAN, "status": SUCCESS})
    return rows.select("transaction_key", "source_system", "city", "status", "amount")


def member_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose labels make up the dimensions.

    Copies that share a content key share every label, so collapsed silver and
    the clean rows hold the same label set; reading clean rows skips the
    collapsing shuffle, and each member list is one distinct aggregation.
    """
    return clean_rows(spark, tables_dir)


def dim_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.all_members(member_source(spark, tables_dir))


def dim_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members numbered 1..N per dimension in byte order of name."""
    shared_dir(spark)
    found = dimensions.all_members(member_source(spark, tables_dir)).checkpoint()
    dims = {dim: dimensions.rebuild_dimension(found.filter(F.col("dimension") == dim).select(F.col("member_name").alias(name)),
                                              name, key)
            for dim, _, name, key in dimensions.LABEL_DIMENSIONS}
    return dimensions.dimension_rows(dims, "int")


def dim_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members found in silver that the earlier load's dimensions lack."""
    found = dimensions.all_members(member_source(spark, tables_dir))
    tables = TableDir(spark, tables_dir)
    prior = profiling.union_all([tables.read(PRIOR_TABLES[dim]).select(F.lit(dim).alias("dimension"),
                                                                       F.col(name).alias("member_name"))
                                 for dim, _, name, _ in dimensions.LABEL_DIMENSIONS])
    return found.join(prior, ["dimension", "member_name"], "left_anti")


def hashed_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.hashed_members(dimensions.all_members(member_source(spark, tables_dir)))


def near_duplicate_dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.near_duplicates(dimensions.all_members(member_source(spark, tables_dir)))


def _silver_and_dims(spark: SparkSession, tables_dir: str):
    """Collapsed silver and its rebuilt dimensions, stored as tables of this run."""
    wh = Warehouse.for_run(spark, "fact")
    silver = wh.overwrite(collapsed_silver(spark, tables_dir), "silver")
    dims = {dim: wh.overwrite(dimensions.rebuild_dimension(dimensions.members(silver, label, name), name, key), f"dim_{dim}")
            for dim, label, name, key in dimensions.LABEL_DIMENSIONS}
    return silver, dims


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, dims = _silver_and_dims(spark, tables_dir)
    return build_fact(silver, dims)


def fact_with_surrogate(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, dims = _silver_and_dims(spark, tables_dir)
    return build_fact_with_surrogate(silver, dims)


def fees_by_city_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees of the extra feed, which its export calls ``field``, per city and card scheme."""
    extra = tuple(f for f in FEEDS if f.source_system == EXTRA_SOURCE)
    return reports.fees_by_city_card(flagged_rows(spark, tables_dir, feeds=extra).where(F.col("reject_reason").isNull()))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CITY_CARD_FEES_SQL = f"""WITH {q.FEED_ROWS}, {q.PARSED_ROWS}, {q.DERIVED_ROWS}, {q.FLAGGED_ROWS}, transactions AS (
  SELECT transaction_key, any_value(city) AS city_name, any_value(card_type) AS card_provider, any_value(amount) AS amount,
         max(field) AS fee
  FROM flagged_rows WHERE reject_reason IS NULL AND source_system = 'trx_extra_10k' GROUP BY transaction_key), totals AS (
  SELECT city_name, card_provider, count(*) AS txn_count, count(fee) AS fee_count, CAST(coalesce(sum(fee), 0) AS HUGEINT) AS fees,
         {q.cents('sum(CASE WHEN fee IS NOT NULL THEN abs(amount) END)')} AS base
  FROM transactions WHERE trim(city_name) <> '' AND trim(card_provider) <> '' GROUP BY city_name, card_provider)
SELECT city_name, card_provider, txn_count, fee_count, CAST(fees AS DECIMAL(28,2)) AS total_fees,
       CAST(CASE WHEN base <> 0 THEN CAST((2 * fees * 100000000 + base) // (2 * base) AS DECIMAL(38,0)) * {q.unit(4)} END
            AS DECIMAL(18,4)) AS fee_pct FROM totals"""

AMOUNT_BY_LABEL_SQL = f"""{q.SILVER_CTES}
SELECT 'city' AS dimension, city AS value, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM silver GROUP BY city
UNION ALL SELECT 'card_type', card_type, CAST(sum(amount) AS DECIMAL(28,2)) FROM silver GROUP BY card_type
UNION ALL SELECT 'status', status, CAST(sum(amount) AS DECIMAL(28,2)) FROM silver GROUP BY status"""

CITY_AMOUNT_DEBT_SQL = f"""{q.SILVER_CTES}
SELECT city, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(CASE WHEN is_debt THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS total_debt FROM silver GROUP BY city"""

_DEBT = "CASE WHEN amount < 0 THEN -amount ELSE 0 END"

DEBT_TOTALS_SQL = f"""{q.SILVER_CTES}
SELECT 'city' AS dimension, city AS value, CAST(sum({_DEBT}) AS DECIMAL(28,2)) AS total_debt FROM silver GROUP BY city
UNION ALL SELECT 'card_type', card_type, CAST(sum({_DEBT}) AS DECIMAL(28,2)) FROM silver GROUP BY card_type"""

DEBT_MEANS_SQL = f"""{q.SILVER_CTES}
SELECT 'city' AS dimension, city AS value, {q.mean(f'sum({_DEBT})', 'count(*)', 6)} AS avg_debt FROM silver GROUP BY city
UNION ALL SELECT 'card_type', card_type, {q.mean(f'sum({_DEBT})', 'count(*)', 6)} FROM silver GROUP BY card_type"""

CITY_COUNTS_SQL = f"{q.SILVER_CTES} SELECT city, count(*) AS txn_count FROM silver GROUP BY city"

TEHRAN_SUCCESS_COUNT_SQL = f"""{q.SILVER_CTES}
SELECT city, status, count(*) AS txn_count FROM silver WHERE city = 'Tehran' AND status = 'Success' GROUP BY city, status"""

TEHRAN_DEBT_MEANS_SQL = f"""{q.SILVER_CTES}
SELECT city, status, {q.mean(f'sum({_DEBT})', 'count(*)', 6)} AS avg_debt FROM silver
WHERE city = 'Tehran' AND status IN ('Success', 'Fail') GROUP BY city, status"""

TEHRAN_SUCCESS_ROWS_SQL = f"""{q.SILVER_CTES}
SELECT transaction_key, source_system, city, status, amount FROM silver WHERE city = 'Tehran' AND status = 'Success'"""

_MEMBERS = """members AS (
  SELECT 'card' AS dimension, card_provider AS member_name FROM dim_card
  UNION ALL SELECT 'location', city_name FROM dim_location
  UNION ALL SELECT 'status', status_label FROM dim_status)"""

DIMENSION_MEMBERS_SQL = f"{q.STAR_CTES}, {_MEMBERS} SELECT dimension, member_name FROM members"

DIMENSION_KEYS_SQL = f"""{q.STAR_CTES}
SELECT 'card' AS dimension, card_id AS member_key, card_provider AS member_name FROM dim_card
UNION ALL SELECT 'location', location_id, city_name FROM dim_location
UNION ALL SELECT 'status', status_id, status_label FROM dim_status"""

NEW_MEMBERS_SQL = f"""{q.STAR_CTES}
SELECT 'card' AS dimension, card_provider AS member_name FROM dim_card
WHERE card_provider NOT IN (SELECT card_provider FROM prior_dim_card)
UNION ALL SELECT 'location', city_name FROM dim_location WHERE city_name NOT IN (SELECT city_name FROM prior_dim_location)
UNION ALL SELECT 'status', status_label FROM dim_status WHERE status_label NOT IN (SELECT status_label FROM prior_dim_status)"""

MEMBER_HASHES_SQL = f"{q.STAR_CTES}, {_MEMBERS} SELECT dimension, member_name, sha256(member_name) AS member_hash FROM members"
