"""Stable placement of rows on shards through a lookup table filled by the shards' preferences.

The table has a prime number of slots. Each shard prefers the slots in an order
of its own, and shards take turns claiming their next free one until none is
left. Shards then hold almost equally many slots, and adding or removing one
moves few others. A row's slot is the hash of its key modulo the table's size,
so placement is one lookup in a table whose size is a parameter, never the
data's.

Rows are spread by key: a key with many rows stays on one shard, so rows that
need no company should be placed by a unique key. A null key has a fixed slot.
Repeated rows go to the same shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The number of the shard that claimed each slot. ``slots`` must be prime and exceed the number of shards."""
    if not 0 < len(shards) < slots:
        raise ValueError("there must be at least one shard and fewer shards than slots")
    position = [zlib.crc32(f"offset:{s}".encode()) % slots for s in shards]
    stride = [zlib.crc32(f"stride:{s}".encode()) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + stride[shard]) % slots
            owner[position[shard]] = shard
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``slot, shard``: the filled table."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(rows: DataFrame, key: str, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, which replace columns of those names."""
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(*keyed.columns, "shard")


def write_shards(rows: DataFrame, key: str, path: str, shards: tuple[str, ...] = SHARDS) -> None:
    """Write ``rows`` to a folder for each shard under ``path``, which must not exist yet."""
    placed = place(rows, key, shards)
    placed.repartition("shard", F.pmod("slot", F.lit(16))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the bytes it brings there."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.octet_length("text").alias("text_bytes"))
    return place(docs, "doc_id").select("doc_id", "slot", "shard", "text_bytes")
