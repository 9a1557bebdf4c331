"""Aggregate reports over silver and marts over the star.

Each report is one aggregation with map-side partial aggregation, so a hot
city or card (a large share of all rows) is combined on the map side before
the shuffle. Reports over several columns unpivot first (``stack``) and
aggregate once, instead of scanning silver once per column. Rates and means
are computed in decimals and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import FAIL_LABELS, IN_PROGRESS_LABELS, SUCCESS_LABELS
from txlake.functions.keys import mean, percent
from txlake.operators.cleaning import debt_magnitude
from txlake.operators.ordering import rank_desc
from txlake.sources.tables import shared_dir

TOTAL = T.DecimalType(28, 2)


def _stacked(df: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """One row per input row and column: ``dimension`` (the column name), ``value``, and ``keep``."""
    args = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(*keep, F.expr(f"stack({len(columns)}, {args}) as (dimension, value)"))


def amount_by_category(silver: DataFrame, columns: tuple[str, ...] = ("city", "card_type", "status")) -> DataFrame:
    """Total amount per value of each column: ``dimension``, ``value``, ``total_amount``."""
    return (_stacked(silver, list(columns), "amount").groupBy("dimension", "value")
            .agg(F.sum("amount").cast(TOTAL).alias("total_amount")))


def city_amount_and_debt(silver: DataFrame) -> DataFrame:
    """Per city: total amount and total debt (magnitude of negative amounts)."""
    return silver.groupBy("city").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum(F.when(F.col("is_debt"), -F.col("amount")).otherwise(F.lit(0).cast(T.DecimalType(18, 2))))
        .cast(TOTAL).alias("total_debt"))


def debt_by_category(silver: DataFrame, columns: tuple[str, ...] = ("city", "card_type")) -> DataFrame:
    """Per value of each column: total debt, row count and mean debt over all its transactions."""
    debts = silver.select("*", debt_magnitude(F.col("amount")).alias("debt"))
    agg = _stacked(debts, list(columns), "debt").groupBy("dimension", "value").agg(
        F.sum("debt").cast(TOTAL).alias("total_debt"), F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("avg_debt", mean(F.col("total_debt"), F.col("rows"), 6))


def count_by(silver: DataFrame, column: str, out: str = "txn_count") -> DataFrame:
    return silver.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def filter_equal(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Rows whose columns equal the given values exactly; filters chain with AND."""
    out = df
    for column, value in conditions.items():
        out = out.filter(F.col(column) == F.lit(value))
    return out


def segment_count(silver: DataFrame, city: str, status: str) -> DataFrame:
    """Count for one city and outcome; no row when nothing matches."""
    return (filter_equal(silver, {"city": city, "status": status})
            .groupBy("city", "status").agg(F.count(F.lit(1)).alias("txn_count")))


def segment_avg_debt(silver: DataFrame, city: str, statuses: tuple[str, ...]) -> DataFrame:
    """Mean debt magnitude for one city and each outcome that has rows."""
    rows = silver.filter((F.col("city") == city) & F.col("status").isin(*statuses))
    agg = rows.groupBy("city", "status").agg(F.sum(debt_magnitude(F.col("amount"))).alias("debt"),
                                             F.count(F.lit(1)).alias("n"))
    return agg.select("city", "status", mean(F.col("debt"), F.col("n"), 6).alias("avg_debt"))


def fees_by_city_card(clean: DataFrame) -> DataFrame:
    """Transactions, fees and their share of the money moved, per city and card scheme; blank labels are left out.

    Copies of a transaction count once, with their highest fee.
    """
    once = clean.groupBy("transaction_key", "city", "card_type", "amount").agg(F.max("field").alias("fee"))
    named = once.where((F.trim("city") != "") & (F.trim("card_type") != ""))
    agg = named.groupBy(F.col("city").alias("city_name"), F.col("card_type").alias("card_provider")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count("fee").alias("fee_count"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(20,0)").alias("fees"),
        (F.sum(F.when(F.col("fee").isNotNull(), F.abs("amount"))) * 100).cast("decimal(28,0)").alias("base"))
    # Ten-thousandths of a per cent as a fraction of whole numbers, so that the share is rounded only once.
    share = F.expr("(fees * 200000000 + base) div (nullif(base, 0) * 2)").cast("decimal(22,0)") / 10_000
    return agg.select("city_name", "card_provider", "txn_count", "fee_count", F.col("fees").cast(TOTAL).alias("total_fees"),
                      share.cast("decimal(18,4)").alias("fee_pct"))


# ---------------------------------------------------------------- star and marts

def star_join(fact: DataFrame, dims: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Inner-join the fact to the named dimensions on their keys; a NULL key drops the row."""
    keys = {"date": "date_sk", "time": "time_id", "card": "card_id", "location": "location_id", "status": "status_id"}
    out = fact
    for name in names:
        key = keys[name]
        dim = dims[name]
        if name == "time":
            dim = dim.select("time_id", F.col("hour").alias("clock_hour"), "time_of_day")
        elif name == "date":
            dim = dim.select("date_sk", "full_date", "year", "month_name", "day_name",
                             F.col("is_weekend").alias("calendar_weekend"))
        out = out.join(dim, key, "inner")
    return out


def _outcomes(label: Column) -> dict[str, Column]:
    return {
        "success_count": F.count_if(label.isin(*SUCCESS_LABELS)),
        "fail_count": F.count_if(label.isin(*FAIL_LABELS)),
        "in_progress_count": F.count_if(label.isin(*IN_PROGRESS_LABELS)),
    }


def mart_daily_city_card(star: DataFrame) -> DataFrame:
    agg = star.groupBy("full_date", "city_name", "card_provider", "status_label").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("fees").cast(TOTAL).alias("total_fees"))
    return agg.select("full_date", "city_name", "card_provider", "status_label", "txn_count", "total_amount",
                      mean(F.col("total_amount"), F.col("txn_count"), 6).alias("avg_amount"), "total_fees")


def mart_hourly_volume(star: DataFrame) -> DataFrame:
    o = _outcomes(F.col("status_label"))
    agg = star.groupBy("time_of_day", F.col("clock_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_amount"),
        o["success_count"].alias("success_count"), o["fail_count"].alias("fail_count"))
    return agg.select("time_of_day", F.col("hour").cast("int").alias("hour"), "txn_count", "total_amount",
                      mean(F.col("total_amount"), F.col("txn_count"), 2).alias("avg_amount"),
                      "success_count", "fail_count",
                      percent(F.col("success_count"), F.col("txn_count")).alias("success_rate_pct"))


def mart_success_fail_by_city_card(star: DataFrame) -> DataFrame:
    o = _outcomes(F.col("status_label"))
    agg = star.groupBy("city_name", "card_provider").agg(
        F.count(F.lit(1)).alias("total_txns"), *[v.alias(k) for k, v in o.items()],
        F.sum("amount").cast(TOTAL).alias("total_amount"))
    return agg.select("city_name", "card_provider", "total_txns", "success_count", "fail_count", "in_progress_count",
                      percent(F.col("success_count"), F.col("total_txns")).alias("success_rate_pct"),
                      percent(F.col("fail_count"), F.col("total_txns")).alias("fail_rate_pct"),
                      mean(F.col("total_amount"), F.col("total_txns"), 2).alias("avg_amount"),
                      "total_amount")


def mart_weekend_vs_weekday(star: DataFrame) -> DataFrame:
    o = _outcomes(F.col("status_label"))
    day_type = F.when(F.col("calendar_weekend"), "Weekend").otherwise("Weekday")
    agg = star.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_amount"),
        o["success_count"].alias("success_count"), o["fail_count"].alias("fail_count"))
    return agg.select("day_type", "txn_count", "total_amount",
                      mean(F.col("total_amount"), F.col("txn_count"), 2).alias("avg_amount"),
                      "success_count", "fail_count",
                      percent(F.col("success_count"), F.col("txn_count")).alias("success_rate_pct"),
                      percent(F.col("fail_count"), F.col("txn_count")).alias("fail_rate_pct"))


def mart_top_cities(star: DataFrame) -> DataFrame:
    """Every city ranked by volume and by unrounded failure rate (ties share a rank).

    Ranks run over the aggregated rows (one per city), which are stored first since both ranks read them.
    """
    o = _outcomes(F.col("status_label"))
    agg = star.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("total_txns"), F.sum("amount").cast(TOTAL).alias("total_volume"),
        o["success_count"].alias("success_count"), o["fail_count"].alias("fail_count"))
    fail_rate = F.try_divide(F.col("fail_count").cast(T.DecimalType(20, 0)), F.col("total_txns").cast(T.DecimalType(20, 0)))
    shared_dir(star.sparkSession)
    agg = agg.withColumn("_fail_rate", fail_rate).checkpoint()
    ranked = rank_desc(rank_desc(agg, "total_txns", "rank_by_volume"), "_fail_rate", "rank_by_fail_rate")
    return ranked.select(
        "city_name", "total_txns", "total_volume",
        mean(F.col("total_volume"), F.col("total_txns"), 2).alias("avg_amount"),
        "success_count", "fail_count",
        percent(F.col("fail_count"), F.col("total_txns")).alias("fail_rate_pct"),
        percent(F.col("success_count"), F.col("total_txns")).alias("success_rate_pct"),
        "rank_by_volume", "rank_by_fail_rate")


def star_top_groups(star: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (year, month, weekday, card, city, status) groups; ties broken by the group values."""
    groups = ["year", "month_name", "day_name", "card_provider", "city_name", "status_label"]
    agg = star.groupBy(*groups).agg(F.count(F.lit(1)).alias("txn_count"),
                                    F.sum("amount").cast(TOTAL).alias("total_amount"))
    return agg.orderBy(F.col("txn_count").desc(), *[F.col(g).asc_nulls_last() for g in groups]).limit(n)


MARTS = {
    "mart_daily_city_card": (["date", "location", "card", "status"], mart_daily_city_card),
    "mart_hourly_volume": (["time", "status"], mart_hourly_volume),
    "mart_success_fail_by_city_card": (["location", "card", "status"], mart_success_fail_by_city_card),
    "mart_weekend_vs_weekday": (["date", "status"], mart_weekend_vs_weekday),
    "mart_top_cities": (["location", "status"], mart_top_cities),
}
