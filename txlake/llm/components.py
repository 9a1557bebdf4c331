"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.sources.tables import Warehouse


def _to_least(arcs: DataFrame) -> DataFrame:
    """Each arc (u, v) with the least node among u and all v of its u."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(least, "u")


def connected_components(links: DataFrame, store: Warehouse, name: str = "links") -> DataFrame:
    """``node, component`` (its least node) for every node of ``links`` (``a, b``).

    Links are rewired in turn to the least neighbour of their larger and of
    their smaller end until every component is a star around its least node,
    which takes a number of turns that grows with the logarithm of the longest
    path. Each turn is stored, so a lost executor costs one turn at most.
    Repeated links and links from a node to itself change nothing.
    """
    columns = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    state, turn = store.overwrite(columns, f"{name}_0"), 0
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        pulled = _to_least(large)
        small = pulled.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(pulled.select("u", F.col("m").alias("v")))
        turn += 1
        state = store.overwrite(small.where("u <> v").distinct(), f"{name}_{turn}")
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
