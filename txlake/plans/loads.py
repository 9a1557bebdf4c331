"""A load of CSV exports through every layer of one lasting store: bronze, silver, star and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import FEEDS, FeedSpec
from txlake.operators.dimensions import LABEL_DIMENSIONS
from txlake.operators.reports import TOTAL
from txlake.plans.bronze import bronze_table, land_exports
from txlake.plans.gold import DIM_TABLES, FACT_TABLE, Star, star_from
from txlake.plans.marts import build_marts
from txlake.plans.silver import silver_from
from txlake.sources.lasting import LastingWarehouse


def load_exports(spark: SparkSession, exports_dir: str, store: str, feeds: tuple[FeedSpec, ...] = FEEDS) -> Star:
    """Take the exports under ``exports_dir`` (one folder for each source) into the store.

    Each load's exports are complete: silver, fact and marts are replaced by what they hold. Dimensions only gain
    members, so keys given by earlier loads stay. Loading the same exports again changes no key and no total.
    """
    wh = LastingWarehouse(spark, store)
    land_exports(spark, exports_dir, wh, feeds)
    bronze = {spec.source_system: wh.read(bronze_table(spec)) for spec in feeds}
    star = star_from(silver_from(bronze, wh, collapse=True, feeds=feeds).silver, wh, keep_keys=True)
    build_marts(star)
    return star


def member_history(wh: LastingWarehouse) -> DataFrame:
    """Every dimension member with the load that added it and what the stored fact holds for it now."""
    fact = wh.read(FACT_TABLE)
    parts = []
    for dim, _, name, key in LABEL_DIMENSIONS:
        held = fact.groupBy(key).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        parts.append(wh.read_loads(DIM_TABLES[dim]).join(held, key, "left").select(
            F.lit(dim).alias("dimension"), F.col(key).cast("bigint").alias("member_key"), F.col(name).alias("member_name"),
            F.col("load").cast("int").alias("first_load"), F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
            F.coalesce("total_amount", F.lit(0)).cast(TOTAL).alias("total_amount")))
    return reduce(DataFrame.unionByName, parts)
