"""Retail discount analytics: date repair, discount buckets and revenue shares.

Shares of a grand total take the total as one scalar from a distributed
aggregate, so no step ever moves all groups into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import DISCOUNT_BUCKETS, DMY_DATE_SHAPE, ISO_DATE_SHAPE, NO_DISCOUNT, PURCHASE_DATE_RULES, TOP_DISCOUNT_BUCKET
from txlake.functions.keys import mean, percent, share
from txlake.functions.parsing import parse_date_by_shape
from txlake.operators.ordering import number_in_order
from txlake.operators.panel import effects_within_units
from txlake.sources.tables import Warehouse

TOTAL = T.DecimalType(28, 2)
RETAIL_COLUMNS = ["user_id", "product_id", "category", "price", "discount_in_percent", "final_price",
                  "payment_method", "purchase_date"]


def discount_bucket(c: Column) -> Column:
    """NULL or 0: No discount; up to 10 (negatives too): Low; up to 25: Medium; above: High."""
    expr = F.when(c.isNull() | (c == 0), F.lit(NO_DISCOUNT))
    for upper, label in DISCOUNT_BUCKETS:
        expr = expr.when(c <= upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_DISCOUNT_BUCKET))


def repair_purchase_date(c: Column) -> Column:
    """Date by text shape: ISO year-month-day or day-month-year; anything else NULL."""
    return parse_date_by_shape(c, PURCHASE_DATE_RULES)


def day_month_year(c: Column) -> Column:
    """First repair attempt: every text read as day-month-year."""
    return parse_date_by_shape(c, [(DMY_DATE_SHAPE, "dd-MM-yyyy")])


def date_shape(c: Column) -> Column:
    """'ISO (YYYY-MM-DD)', 'DMY (DD-MM-YYYY)' or 'UNMATCHED: <text>'; NULL for NULL."""
    return (F.when(c.rlike(ISO_DATE_SHAPE), F.lit("ISO (YYYY-MM-DD)"))
            .when(c.rlike(DMY_DATE_SHAPE), F.lit("DMY (DD-MM-YYYY)"))
            .when(c.isNotNull(), F.concat(F.lit("UNMATCHED: "), c)))


def reload_rows(staging: DataFrame) -> DataFrame:
    """Staging rows in the target's shape, with the purchase date repaired; repeats kept."""
    return staging.select(*[repair_purchase_date(F.col(c)).alias(c) if c == "purchase_date" else F.col(c)
                            for c in RETAIL_COLUMNS])


def total_of(rows: DataFrame, column: str):
    """Grand total of a column, as one scalar (distributed partial sums)."""
    return rows.agg(F.sum(column).cast(TOTAL)).first()[0]


def _share(part: Column, total) -> Column:
    if total is None:
        return F.lit(None).cast(T.DecimalType(10, 2))
    return share(part, F.lit(total).cast(TOTAL))


def discount_lift(rows: DataFrame) -> DataFrame:
    """Per category: mean final price with and without discount, and the lift from unrounded means."""
    fp = F.col("final_price")
    disc = F.col("discount_in_percent")
    on = disc > 0
    off = disc.isNull() | (disc == 0)
    agg = rows.groupBy("category").agg(
        F.sum(F.when(on, fp)).alias("sd"), F.count(F.when(on, fp)).alias("cd"),
        F.sum(F.when(off, fp)).alias("sn"), F.count(F.when(off, fp)).alias("cn"))
    # 100 (sd/cd - sn/cn) / (sn/cn) in hundredths, as one fraction of whole numbers, so that it is rounded only once.
    cents = {c: (F.col(c) * 100).cast("decimal(20,0)") for c in ("sd", "sn")}
    base = cents["sn"] * F.col("cd").cast("decimal(17,0)")
    gain = cents["sd"] * F.col("cn").cast("decimal(17,0)") - base
    fraction = agg.withColumns({"gain": gain, "base": F.when(base != 0, base)})
    lift = F.expr("sign(gain) * sign(base) * ((abs(gain) * 20000 + abs(base)) div (abs(base) * 2))").cast("decimal(20,0)") / 100
    return fraction.select("category",
                      mean(F.col("sd"), F.col("cd"), 2).alias("discounted_aov"),
                      mean(F.col("sn"), F.col("cn"), 2).alias("non_discounted_aov"),
                      lift.cast(T.DecimalType(22, 2)).alias("lift_percentage"))


def revenue_contribution(rows: DataFrame, n: int = 100) -> DataFrame:
    """Revenue per category, payment method and discount with its share of the total; the ``n`` smallest shares."""
    total = total_of(rows, "final_price")
    groups = rows.groupBy("category", "payment_method", "discount_in_percent").agg(
        F.sum("final_price").cast(TOTAL).alias("category_revenue"))
    out = groups.select("category", "payment_method", "discount_in_percent", "category_revenue",
                        F.lit(total).cast(TOTAL).alias("total_revenue"),
                        _share(F.col("category_revenue"), total).alias("contribution_percentage"),
                        discount_bucket(F.col("discount_in_percent")).alias("discount_ranges"))
    order = [F.col(c).asc_nulls_last() for c in ("contribution_percentage", "category_revenue", "category",
                                                  "payment_method", "discount_in_percent")]
    return out.orderBy(*order).limit(n)


def bucket_report(rows: DataFrame) -> DataFrame:
    """Per bucket: revenue, share of total revenue, items, mean list and final price."""
    total = total_of(rows, "final_price")
    agg = rows.groupBy(discount_bucket(F.col("discount_in_percent")).alias("discount_ranges")).agg(
        F.sum("final_price").cast(TOTAL).alias("bucket_revenue"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(TOTAL).alias("_sp"), F.count("price").alias("_cp"),
        F.count("final_price").alias("_cf"))
    return agg.select("discount_ranges", "bucket_revenue",
                      _share(F.col("bucket_revenue"), total).alias("contribution_percentage"),
                      "item_count",
                      mean(F.col("_sp"), F.col("_cp"), 2, 18).alias("avg_list_price"),
                      mean(F.col("bucket_revenue"), F.col("_cf"), 2, 18).alias("avg_final_price"))


def category_share_in_bucket(rows: DataFrame) -> DataFrame:
    """Each category's share of its bucket's item count.

    The window is partitioned by bucket and runs over aggregated (bucket, category) rows.
    """
    counts = rows.groupBy(discount_bucket(F.col("discount_in_percent")).alias("discount_bucket"), "category").agg(
        F.count(F.lit(1)).alias("item_count"))
    in_bucket = F.sum("item_count").over(Window.partitionBy("discount_bucket"))
    return counts.select("discount_bucket", "category", "item_count",
                         percent(F.col("item_count"), in_bucket).alias("share_pct"))


def discount_by_popularity(rows: DataFrame, groups: int = 4) -> DataFrame:
    """Discount buckets of items sold, by how well their products sell.

    Products in order of items sold are cut into ``groups`` of equal size (larger ones first); 1 holds the best sellers.
    """
    labels = [NO_DISCOUNT, *(label for _, label in DISCOUNT_BUCKETS), TOP_DISCOUNT_BUCKET]
    bucket = discount_bucket(F.col("discount_in_percent"))
    products = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"), *[F.count_if(bucket == b).alias(b) for b in labels])
    placed = number_in_order(products, [F.col("items").desc(), F.col("product_id").asc()], "place")
    size, larger = divmod(placed.count(), groups)
    at, edge = F.col("place") - 1, larger * (size + 1)
    group = F.when(at < edge, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - edge) / max(size, 1))) + 1
    sums = placed.groupBy(group.cast("int").alias("popularity_group")).agg(F.sum("items").alias("items"), *[F.sum(f"`{b}`").alias(b) for b in labels])
    long = sums.unpivot(["popularity_group", "items"], [F.col(f"`{b}`") for b in labels], "discount_ranges", "item_count")
    return long.where("item_count > 0").select("popularity_group", "discount_ranges", "item_count",
                                               percent(F.col("item_count"), F.col("items")).alias("share_pct"))


def discount_effects(rows: DataFrame, store: Warehouse) -> DataFrame:
    """Items that a product sells more in a month if all of them carry a discount of a bucket, against none.

    Product and month are held constant, so fast sellers and busy months do not count as an effect of discounts.
    Effect and standard error are NULL where the data leave them undetermined. Rows without a date are left out.
    """
    labels = [*(label for _, label in DISCOUNT_BUCKETS), TOP_DISCOUNT_BUCKET]
    month = F.year("purchase_date") * 12 + F.month("purchase_date")
    bucket = discount_bucket(F.col("discount_in_percent"))
    cells = rows.where("purchase_date IS NOT NULL").groupBy("product_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("items"), *[F.avg((bucket == label).cast("double")).alias(label) for label in labels])
    effects = effects_within_units(cells, "product_id", "month", labels, "items", store)
    return rows.sparkSession.createDataFrame([(label, *both) for label, both in zip(labels, effects, strict=True)],
                                             "discount_ranges string, effect double, std_error double")


def earliest_purchases(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest purchases; NULL dates last, ties broken by every other column."""
    order = [F.col(c).asc_nulls_last() for c in ["purchase_date"] + RETAIL_COLUMNS[:-1]]
    return rows.orderBy(*order).limit(n)


def buyer_return(rows: DataFrame, days: int = 90) -> DataFrame:
    """Of buyers won in a month with a discount of a bucket, how many bought again within ``days``, and for how much.

    A buyer's rows are first summed by day, so neither a busy buyer nor repeated rows pile up in one task.
    Buyers whose ``days`` are not over by the last purchase of all are left out.
    """
    by_day = rows.where("purchase_date IS NOT NULL").groupBy("user_id", "purchase_date").agg(
        F.max(F.coalesce("discount_in_percent", F.lit(0))).alias("top"), F.sum("final_price").alias("paid"))
    until = by_day.agg(F.max("purchase_date")).first()[0]
    first = by_day.groupBy("user_id").agg(F.min(F.struct("purchase_date", "top")).alias("first"))
    seen = first.where(F.date_add("first.purchase_date", days) <= F.lit(until).cast("date"))
    later = F.datediff("purchase_date", "first.purchase_date").between(1, days)
    buyers = by_day.join(seen, "user_id").groupBy("user_id", "first").agg(F.count_if(later).alias("returns"), F.sum(F.when(later, F.col("paid"))).alias("paid"))
    groups = buyers.groupBy(F.trunc("first.purchase_date", "month").alias("first_month"), discount_bucket(F.col("first.top")).alias("first_discount"))
    sums = groups.agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("returns") > 0).alias("returned"),
                      F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("return_revenue"))
    return sums.select("first_month", "first_discount", "buyers", "returned", percent(F.col("returned"), F.col("buyers")).alias("return_pct"), "return_revenue")
