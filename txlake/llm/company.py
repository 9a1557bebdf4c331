"""Rows whose key other rows have as well."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_in_company(rows: DataFrame, key: str, member: str | None = None) -> DataFrame:
    """The rows whose ``key`` (a bigint without nulls) occurs more than once.

    With ``member`` (likewise), rows that agree in both count once and come back once.
    Rows are sorted by key and read as a stream, so a key with very many rows
    takes no more memory than others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the last row, while it is the only one of its key
        last = before = None
        for batch in batches:
            if member and batch.num_rows:
                pairs = np.stack([batch.column(key).to_numpy(), batch.column(member).to_numpy()], 1)
                new = np.append(before is None or (pairs[0] != before).any(), (pairs[1:] != pairs[:-1]).any(axis=1))
                before = pairs[-1]
                batch = batch.filter(pa.array(new))
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
                last = None
            keys = batch.column(key).to_numpy()
            equal = keys[1:] == keys[:-1]
            keep = np.append(keys[0] == last, equal) | np.append(equal, False)
            held, last = None if keep[-1] else batch.slice(batch.num_rows - 1), keys[-1]
            yield batch.filter(pa.array(keep))

    return rows.repartition(key).sortWithinPartitions(key, *([member] if member else [])).mapInArrow(run, rows.schema)
