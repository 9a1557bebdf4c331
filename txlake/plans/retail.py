"""Retail jobs: reload the item table from staging with repaired dates, then analyse discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import retail
from txlake.operators.profiling import cleaned_value_counts, value_counts
from txlake.operators.validation import row_parity
from txlake.plans import sqlbase as q
from txlake.sources.tables import TableDir, Warehouse

STAGING_TABLE = "ecom_staging"
RETAIL_TABLE = "ecom_data"


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableDir(spark, tables_dir).read(STAGING_TABLE)


def reload_retail(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    """Replace the retail table with every staging row; fails if the loaded count differs. The count is stored beside it."""
    stage = staging(spark, tables_dir)
    loaded = wh.overwrite(retail.reload_rows(stage), RETAIL_TABLE)
    counts = wh.overwrite(wh.row_counts([RETAIL_TABLE]), f"{RETAIL_TABLE}_row_count")
    row_parity(stage.count(), counts.first()["rows"], ("staging", RETAIL_TABLE))
    return loaded


def retail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows as the reload stores them (repaired dates), without writing."""
    return retail.reload_rows(staging(spark, tables_dir))


def retail_staging_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reload_retail(spark, tables_dir, Warehouse.for_run(spark, "retail"))


def retail_discount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket report over the reloaded table (read back from storage, not staging)."""
    return retail.bucket_report(retail_staging_reload(spark, tables_dir))


def discount_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.discount_lift(retail_rows(spark, tables_dir))


def revenue_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.revenue_contribution(retail_rows(spark, tables_dir))


def category_share_in_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.category_share_in_bucket(retail_rows(spark, tables_dir))


def earliest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.earliest_purchases(retail_rows(spark, tables_dir))


def discount_by_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether best-selling products get other discounts than slow ones."""
    return retail.discount_by_popularity(retail_rows(spark, tables_dir))


def buyer_return_by_first_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether buyers won with a discount come back within 90 days."""
    return retail.buyer_return(retail_rows(spark, tables_dir))


def discount_effect_on_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether discounts drive volume or merely go to fast sellers."""
    return retail.discount_effects(retail_rows(spark, tables_dir), Warehouse.for_run(spark, "discount-effects"))


def date_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged purchase dates counted by textual shape."""
    stage = staging(spark, tables_dir)
    return stage.groupBy(retail.date_shape(F.col("purchase_date")).alias("format_type")).agg(
        F.count(F.lit(1)).alias("rows"))


def parse_date_single_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_value_counts(staging(spark, tables_dir), "purchase_date", "purchase_date_raw", "purchase_date",
                                retail.day_month_year)


def parse_date_mixed_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_value_counts(staging(spark, tables_dir), "purchase_date", "purchase_date_raw", "purchase_date",
                                retail.repair_purchase_date)


def discount_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = value_counts(staging(spark, tables_dir), "discount_in_percent", "discount_in_percent")
    return counts.select("discount_in_percent", retail.discount_bucket(F.col("discount_in_percent")).alias("discount_ranges"),
                         "rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPAIRED = ("CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN CAST(try_strptime(purchase_date, '%Y-%m-%d') AS DATE) "
             "WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
             "THEN CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) END")
_DMY = ("CASE WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
        "THEN CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) END")
_BUCKET = ("CASE WHEN discount_in_percent IS NULL OR discount_in_percent = 0 THEN 'No discount' "
           "WHEN discount_in_percent <= 10 THEN 'Low discount' WHEN discount_in_percent <= 25 THEN 'Medium discount' "
           "ELSE 'High discount' END")
_ROWS = f"""WITH items AS (
  SELECT user_id, product_id, category, price, discount_in_percent, final_price, payment_method,
         {_REPAIRED} AS purchase_date FROM ecom_staging)"""

RELOADED_ITEMS_SQL = f"{_ROWS} SELECT * FROM items"

BUCKET_REPORT_SQL = f"""{_ROWS}, b AS (SELECT {_BUCKET} AS discount_ranges, * FROM items)
SELECT discount_ranges, CAST(sum(final_price) AS DECIMAL(28,2)) AS bucket_revenue,
       {q.money_pct('sum(final_price)', '(SELECT sum(final_price) FROM items)')} AS contribution_percentage,
       count(*) AS item_count, {q.mean('sum(price)', 'count(price)', 2, 18)} AS avg_list_price,
       {q.mean('sum(final_price)', 'count(final_price)', 2, 18)} AS avg_final_price
FROM b GROUP BY discount_ranges"""

_SD, _CD = "sum(CASE WHEN discount_in_percent > 0 THEN final_price END)", "count(CASE WHEN discount_in_percent > 0 THEN final_price END)"
_OFF = "discount_in_percent IS NULL OR discount_in_percent = 0"
_SN, _CN = f"sum(CASE WHEN {_OFF} THEN final_price END)", f"count(CASE WHEN {_OFF} THEN final_price END)"

_LIFT_NUM = f"({q.cents(_SD)} * {_CN} - {q.cents(_SN)} * {_CD})"
_LIFT_DEN = f"({q.cents(_SN)} * {_CD})"

LIFT_BY_CATEGORY_SQL = f"""{_ROWS}
SELECT category, {q.mean(_SD, _CD, 2)} AS discounted_aov, {q.mean(_SN, _CN, 2)} AS non_discounted_aov,
       CAST(CASE WHEN {_CD} > 0 AND {_CN} > 0 AND {q.cents(_SN)} <> 0 THEN
         CAST(sign({_LIFT_NUM}) * sign({_LIFT_DEN}) * ((2 * abs({_LIFT_NUM}) * 10000 + abs({_LIFT_DEN}))
              // (2 * abs({_LIFT_DEN}))) AS DECIMAL(38,0)) * {q.unit(2)} END AS DECIMAL(22,2)) AS lift_percentage
FROM items GROUP BY category"""

SMALLEST_REVENUE_SHARES_SQL = f"""{_ROWS}, g AS (
  SELECT category, payment_method, discount_in_percent, CAST(sum(final_price) AS DECIMAL(28,2)) AS category_revenue,
         CAST((SELECT sum(final_price) FROM items) AS DECIMAL(28,2)) AS total_revenue,
         {q.money_pct('sum(final_price)', '(SELECT sum(final_price) FROM items)')} AS contribution_percentage,
         {_BUCKET} AS discount_ranges
  FROM items GROUP BY category, payment_method, discount_in_percent)
SELECT * FROM g ORDER BY contribution_percentage ASC NULLS LAST, category_revenue ASC NULLS LAST,
  category ASC NULLS LAST, payment_method ASC NULLS LAST, discount_in_percent ASC NULLS LAST LIMIT 100"""

CATEGORY_BUCKET_SHARES_SQL = f"""{_ROWS}, c AS (
  SELECT {_BUCKET} AS discount_bucket, category, count(*) AS item_count FROM items GROUP BY 1, 2)
SELECT discount_bucket, category, item_count,
       {q.pct('item_count', 'sum(item_count) OVER (PARTITION BY discount_bucket)')} AS share_pct FROM c"""

EARLIEST_ITEMS_SQL = f"""{_ROWS}
SELECT * FROM items ORDER BY purchase_date ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST,
  category ASC NULLS LAST, price ASC NULLS LAST, discount_in_percent ASC NULLS LAST, final_price ASC NULLS LAST,
  payment_method ASC NULLS LAST LIMIT 10"""

DATE_SHAPES_SQL = """
SELECT CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'ISO (YYYY-MM-DD)'
            WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'DMY (DD-MM-YYYY)'
            WHEN purchase_date IS NOT NULL THEN 'UNMATCHED: ' || purchase_date END AS format_type, count(*) AS rows
FROM ecom_staging GROUP BY 1"""

DAY_MONTH_YEAR_DATES_SQL = f"""
SELECT purchase_date AS purchase_date_raw, {_DMY} AS purchase_date, count(*) AS rows FROM ecom_staging GROUP BY 1"""

REPAIRED_DATES_SQL = f"""
SELECT purchase_date AS purchase_date_raw, {_REPAIRED} AS purchase_date, count(*) AS rows FROM ecom_staging GROUP BY 1"""

DISCOUNT_BUCKETS_SQL = f"""
SELECT discount_in_percent, {_BUCKET} AS discount_ranges, count(*) AS rows FROM ecom_staging GROUP BY 1"""

POPULARITY_DISCOUNTS_SQL = f"""
WITH products AS (SELECT product_id, ntile(4) OVER (ORDER BY count(*) DESC, product_id) AS popularity_group FROM ecom_staging GROUP BY product_id),
items AS (
  SELECT popularity_group, CASE WHEN coalesce(discount_in_percent, 0) = 0 THEN 'No discount' WHEN discount_in_percent <= 10 THEN 'Low discount'
         WHEN discount_in_percent <= 25 THEN 'Medium discount' ELSE 'High discount' END AS discount_ranges
  FROM ecom_staging JOIN products USING (product_id)),
counts AS (SELECT popularity_group, discount_ranges, count(*) AS item_count FROM items GROUP BY ALL)
SELECT CAST(popularity_group AS INTEGER) AS popularity_group, discount_ranges, item_count,
       {q.pct('item_count', 'sum(item_count) OVER (PARTITION BY popularity_group)')} AS share_pct FROM counts"""

BUYER_RETURN_SQL = f"""{_ROWS}, dated AS (SELECT *, min(purchase_date) OVER (PARTITION BY user_id) AS day FROM items WHERE purchase_date IS NOT NULL),
buyers AS (
  SELECT user_id, day, max(CASE WHEN purchase_date = day THEN COALESCE(discount_in_percent, 0) END) AS discount_in_percent,
         count(CASE WHEN purchase_date - day BETWEEN 1 AND 90 THEN 1 END) AS n, sum(CASE WHEN purchase_date - day BETWEEN 1 AND 90 THEN final_price END) AS paid
  FROM dated GROUP BY 1, 2 HAVING day + 90 <= (SELECT max(purchase_date) FROM dated))
SELECT CAST(date_trunc('month', day) AS DATE) AS first_month, {_BUCKET} AS first_discount, count(*) AS buyers, count(CASE WHEN n > 0 THEN 1 END) AS returned,
       {q.pct('count(CASE WHEN n > 0 THEN 1 END)', 'count(*)')} AS return_pct, CAST(COALESCE(sum(paid), 0) AS DECIMAL(28,2)) AS return_revenue
FROM buyers GROUP BY 1, 2"""
