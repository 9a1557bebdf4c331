"""Reports on how totals came about: late files by month of closing, and the step from the older single-feed report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import FEEDS
from txlake.functions.keys import percent
from txlake.operators.reports import TOTAL
from txlake.plans import sqlbase as q
from txlake.plans.feeds import collapsed_silver, flagged_rows, raw_union

OLD_REPORT_SOURCE = FEEDS[0].source_system


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def month_close_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's transactions as known at its own close and at every later one.

    A transaction is known from the first file that brought it. Transactions are first summed by month and month of
    arrival, so only a few rows for each pair of months are left when closes are filled in.
    """
    clean = flagged_rows(spark, tables_dir).where("reject_reason IS NULL AND transaction_date IS NOT NULL")
    known = clean.groupBy("transaction_key", "transaction_date", "amount").agg(F.min("bronze_ingested_at").alias("known_at"))
    txn_month = F.trunc("transaction_date", "month").alias("txn_month")
    arrived = F.greatest(F.trunc(F.to_date("known_at"), "month"), txn_month)  # files from before the month count at its close
    news = known.groupBy(txn_month, arrived.alias("closing_month")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    last = F.lit(raw_union(spark, tables_dir, ["ingested_at"]).agg(F.trunc(F.to_date(F.max("ingested_at")), "month")).first()[0]).cast("date")
    closes = news.select("txn_month").distinct().where(F.col("txn_month") <= last).select(
        "txn_month", F.explode(F.sequence("txn_month", last, F.expr("interval 1 month"))).alias("closing_month"))
    filled = closes.join(news, ["txn_month", "closing_month"], "left")
    so_far = "OVER (PARTITION BY txn_month ORDER BY closing_month)"
    counted = filled.select("txn_month", "closing_month", F.expr(f"coalesce(sum(n) {so_far}, 0)").alias("txn_count"),
                            _money(F.expr(f"sum(total) {so_far}")).alias("total_amount"))
    months = "OVER (PARTITION BY txn_month ORDER BY closing_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return counted.select("txn_month", "closing_month", "txn_count", "total_amount",
                          percent(F.col("txn_count"), F.expr(f"last(txn_count) {months}")).alias("known_pct"),
                          (F.col("total_amount") - F.expr(f"first(total_amount) {months}")).cast(TOTAL).alias("revised_by"))


def old_totals_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City by city, what leads from the older report's total over one feed to today's over all.

    Rows are first reduced to one for each content key with its copies, which tells what copies add to the old total.
    """
    rows = flagged_rows(spark, tables_dir)
    old = F.col("source_system") == OLD_REPORT_SOURCE
    amount = F.coalesce("amount", F.lit(0).cast(T.DecimalType(18, 2)))
    reasons = F.col("reject_reason").isNotNull()
    copies = F.count(F.lit(1)).cast("decimal(12,0)").alias("copies")
    keys = rows.groupBy("transaction_key", "source_system", "city", amount.alias("amount"), reasons.alias("failed")).agg(copies)
    of = {"all_rows": old, "rejected": old & F.col("failed"), "once": old & ~F.col("failed"), "others": ~old & ~F.col("failed")}
    every = F.col("amount") * F.col("copies")
    sums = keys.where(old | ~F.col("failed")).groupBy("city").agg(
        *[_money(F.sum(F.when(of[c], every if c in ("all_rows", "rejected") else F.col("amount")))).alias(c) for c in of])
    return sums.select("city", F.col("all_rows").alias("old_total"), "rejected",
                       (F.col("all_rows") - F.col("rejected") - F.col("once")).cast(TOTAL).alias("repeats"), F.col("others").alias("other_feeds"),
                       (F.col("once") + F.col("others")).cast(TOTAL).alias("new_total"))


def id_as_account_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether transactions with one reference number agree in card and city more often than any two of a source.

    Pairs are counted from the sizes of groups, never formed, so an id with a tenth of all rows is one row here.
    """
    silver = collapsed_silver(spark, tables_dir)
    long = silver.select("source_system", "id", F.expr("stack(2, 'card_type', card_type, 'city', city) AS (attribute, value)")).where("value <> ''")
    cells = long.groupBy("source_system", "attribute", "id", "value").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("n"))

    def pairs(keys: list[str], name: str) -> DataFrame:
        sums = cells.groupBy("source_system", "attribute", *keys).agg(F.sum("n").cast("decimal(19,0)").alias("n"))
        return sums.groupBy("source_system", "attribute").agg(F.sum((F.col("n") * (F.col("n") - 1) / 2).cast("decimal(38,0)")).alias(name))

    counts = pairs(["id"], "same_id")
    for keys, name in ((["id", "value"], "same_both"), (["value"], "same_value"), ([], "every")):
        counts = counts.join(pairs(keys, name), ["source_system", "attribute"])
    share = lambda part, whole: F.try_divide(F.col(part).cast("double") * 100, F.col(whole).cast("double"))
    return counts.select("source_system", "attribute", F.col("same_id").cast("bigint").alias("same_id_pairs"),
                         share("same_both", "same_id").alias("same_id_agree_pct"), share("same_value", "every").alias("all_agree_pct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTH_CLOSES_SQL = f"""{q.FEED_CTES}, known AS (
  SELECT transaction_key, date_trunc('month', transaction_date) AS m, amount, min(ingested_at AT TIME ZONE 'UTC') AS at
  FROM flagged_rows WHERE reject_reason IS NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3),
closes AS (
  SELECT m, CAST(unnest(generate_series(m, (SELECT date_trunc('month', max(ingested_at AT TIME ZONE 'UTC')) FROM feed_rows), INTERVAL 1 MONTH)) AS DATE) AS c
  FROM (SELECT DISTINCT CAST(m AS TIMESTAMP) AS m FROM known)),
seen AS (
  SELECT CAST(closes.m AS DATE) AS txn_month, c AS closing_month, count(transaction_key) AS txn_count,
         CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM closes LEFT JOIN known ON known.m = closes.m AND known.at < c + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT *, {q.pct('txn_count', 'last_value(txn_count) OVER w')} AS known_pct,
       CAST(total_amount - first_value(total_amount) OVER w AS DECIMAL(28,2)) AS revised_by
FROM seen WINDOW w AS (PARTITION BY txn_month ORDER BY closing_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def _sum(condition: str) -> str:
    return f"CAST(COALESCE(sum(CASE WHEN {condition} THEN amount END), 0) AS DECIMAL(28,2))"


_OLD = f"source_system = '{OLD_REPORT_SOURCE}'"

OLD_TOTALS_SQL = f"""{q.FEED_CTES}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_key, reject_reason IS NULL) AS copy FROM flagged_rows)
SELECT city, {_sum(_OLD)} AS old_total, {_sum(f'{_OLD} AND reject_reason IS NOT NULL')} AS rejected,
       {_sum(f'{_OLD} AND reject_reason IS NULL AND copy > 1')} AS repeats,
       {_sum(f'NOT {_OLD} AND reject_reason IS NULL AND copy = 1')} AS other_feeds,
       {_sum('reject_reason IS NULL AND copy = 1')} AS new_total
FROM numbered WHERE {_OLD} OR reject_reason IS NULL GROUP BY city"""

AGREEMENT_OF_IDS_SQL = f"""{q.SILVER_CTES}, long AS (
  SELECT source_system, id, 'card_type' AS attribute, card_type AS v FROM silver WHERE card_type <> ''
  UNION ALL SELECT source_system, id, 'city', city FROM silver WHERE city <> ''),
by_id AS (SELECT source_system, attribute, sum(n * (n - 1) // 2) AS p FROM (SELECT source_system, attribute, id, count(*) AS n FROM long GROUP BY 1, 2, 3) GROUP BY 1, 2),
by_both AS (SELECT source_system, attribute, sum(n * (n - 1) // 2) AS p FROM (SELECT source_system, attribute, id, v, count(*) AS n FROM long GROUP BY 1, 2, 3, 4) GROUP BY 1, 2),
by_value AS (SELECT source_system, attribute, sum(n * (n - 1) // 2) AS p FROM (SELECT source_system, attribute, v, count(*) AS n FROM long GROUP BY 1, 2, 3) GROUP BY 1, 2),
every AS (SELECT source_system, attribute, count(*) * (count(*) - 1) // 2 AS p FROM long GROUP BY 1, 2)
SELECT source_system, attribute, CAST(by_id.p AS BIGINT) AS same_id_pairs,
       CASE WHEN by_id.p > 0 THEN CAST(by_both.p AS DOUBLE) * 100 / by_id.p END AS same_id_agree_pct,
       CASE WHEN every.p > 0 THEN CAST(by_value.p AS DOUBLE) * 100 / every.p END AS all_agree_pct
FROM by_id JOIN by_both USING (source_system, attribute) JOIN by_value USING (source_system, attribute) JOIN every USING (source_system, attribute)"""
