"""Numbers and ranks over a global order, at any size.

A window over a global order runs in one task. Here the rows are range-partitioned
instead, counted up within each partition, and raised by what the partitions before
it hold. Ranks first count the rows of each value, so a value that very many rows
share is one row by the time the order is cut into partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.sources.tables import shared_dir


def _sum_before(rows: str, window: Window) -> Column:
    return F.coalesce(F.sum(rows).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def count_before(df: DataFrame, order: list[Column], rows: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``rows`` over all earlier rows in ``order``, which must leave no ties."""
    shared_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("_part").agg(F.sum(rows).alias("_rows_in_part"))
    parts = parts.select("_part", _sum_before("_rows_in_part", Window.orderBy("_part")).alias("_earlier_parts"))
    within = _sum_before(rows, Window.partitionBy("_part").orderBy(*order))
    # One row per partition: small by construction.
    return (dealt.withColumn(before, within).join(F.broadcast(parts), "_part")
            .withColumn(before, F.col(before) + F.col("_earlier_parts")).drop("_part", "_earlier_parts"))


def number_in_order(df: DataFrame, order: str | list[Column], key_col: str, offset: int = 0) -> DataFrame:
    """Add ``key_col`` = offset + 1, 2, ... N in ``order`` (a column, ascending by bytes, or expressions) without ties."""
    order = [F.col(order).asc()] if isinstance(order, str) else order
    placed = count_before(df.withColumn("_one", F.lit(1)), order, "_one", "_before")
    return placed.withColumn(key_col, (F.col("_before") + 1 + F.lit(offset)).cast("long")).drop("_one", "_before")


def rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a larger ``value`` (ties share a rank, the next skips)."""
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = count_before(counts, [F.col("_value").desc()], "_rows", "_before").select(
        "_value", (F.col("_before") + 1).cast("int").alias(rank_col))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
