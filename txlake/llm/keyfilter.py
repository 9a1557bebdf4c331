"""A filter of fixed size that tells which 64-bit keys cannot be in a table.

It lets tasks leave out most rows without a partner before a join shuffles
them. The join still decides: with many keys the filter lets more rows pass,
but it never grows and never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 1 MB on the way to each task.
BITS = 1 << 23


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter for the keys in ``column``."""
    place = F.pmod(F.col(column), F.lit(BITS))
    words = keys.groupBy(F.floor(place / 32).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, {BITS}) % 32 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 32, dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, False if it is surely not among those that the filter was made of."""
    at = keys % BITS
    return (table[at // 32] >> (at % 32)) & 1 == 1


def passing(rows: DataFrame, column: str, table: np.ndarray, wanted: bool = True) -> DataFrame:
    """The rows whose key may be in the filter's table, or the others, which include those without a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(column)
            found = may_contain(table, pc.fill_null(keys, 0).to_numpy()) & keys.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found == wanted))

    return rows.mapInArrow(run, rows.schema)
