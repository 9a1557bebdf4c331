"""Groups of documents with identical texts, found by distributed radix partitioning from the first byte on.

All documents start in one group. Each round cuts the next bytes off every text and splits the groups by them; a text
alone in its group is settled, and so is a group whose texts have ended. Only the others go on, with what is left of
their texts, so equality is decided by the bytes themselves and needs no digest. The slices grow from round to round,
which bounds the number of rounds by the logarithm of the longest text.

Groups are counted by aggregation before their members are told, so a text that a third of all rows share meets its
count in a join that Spark can split. Each round is stored; a lost executor costs no more than its part of a round.

A null text counts as empty, and all empty texts are equal. Of equal texts the row with the largest id stays; a null id
is the smallest. Rows that repeat both id and text are copies too: exactly one of them stays. Other columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.sources.tables import Warehouse

FIRST_SLICE = 64
GROWTH = 16
LONGEST_SLICE = 1 << 24


def _split(texts: DataFrame, store: Warehouse, turn: int, width: int) -> DataFrame:
    """Split each ``branch`` by the next ``width`` bytes of ``rest``; ``rest`` is null for settled rows.

    Adds ``group_size`` and ``keep_id`` of the new branch, which are final for settled rows, and ``number``, unique in the table.
    """
    cut = texts.withColumn("slice", F.substring("rest", 1, width))
    shared = (cut.groupBy("branch", "slice").agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
              .where("group_size > 1").withColumn("next_branch", F.monotonically_increasing_id()))
    shared = store.overwrite(shared, f"branches_{turn}")
    goes_on = F.col("next_branch").isNotNull() & (F.length("slice") == width)
    # A merge join at every size: it spills, and Spark splits hot keys.
    return store.overwrite(cut.join(shared.hint("merge"), ["branch", "slice"], "left").select(
        "doc_id", "text_sha256", F.col("next_branch").alias("branch"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.when(F.col("next_branch").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(goes_on, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
        F.monotonically_increasing_id().alias("number")), f"round_{turn}")


def equal_texts(docs: DataFrame, first_slice: int = FIRST_SLICE, growth: int = GROWTH) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``)."""
    store = Warehouse.for_run(docs.sparkSession, "equal-texts")
    text: Column = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    open_ = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.lit(0).cast("bigint").alias("branch"), text.alias("rest"))
    settled: list[DataFrame] = []
    width = first_slice
    while not settled or not open_.isEmpty():
        after = _split(open_, store, len(settled), width)
        settled.append(after.where("rest is null").drop("rest").withColumn("turn", F.lit(len(settled))))
        open_ = after.where("rest is not null").select(*open_.columns)
        width = min(width * growth, LONGEST_SLICE)
    rows = reduce(DataFrame.unionByName, settled)
    # Several rows may carry a group's largest id; one of them stays.
    stay = (rows.where("group_size > 1 and doc_id <=> keep_id").groupBy("turn", "branch").agg(F.max("number").alias("number"))
            .withColumn("stays", F.lit(True)))
    groups = rows.where("group_size > 1").join(stay, ["turn", "branch", "number"], "left").withColumn("kept", F.coalesce("stays", F.lit(False)))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return rows.where("group_size = 1").withColumn("kept", F.lit(True)).select(*columns).unionByName(groups.select(*columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
