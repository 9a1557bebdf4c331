"""Product quantisation: vectors cut into parts, each part replaced by the number of its nearest codebook entry.

Codebooks are fitted in rounds of assignment and averaging, all in integers: a component ``x`` becomes
``floor(SCALE * x)``, distances and means are exact, and the result does not depend on how rows are dealt to tasks.

After the first rounds most parts keep their entry, and bounds show it without measuring all distances. With each part is
stored its entry, the distance to the nearest other entry, and the round both were measured in. Since then that
distance has shrunk by no more than the net way any other entry has moved, which follows from the codebooks of both
rounds; these are all kept. This is tighter than adding up the way of every round. Parts whose own entry is not nearer
than that are measured anew. Vectors are stored again with fresh bounds only after a round in which most old ones failed.

Per task, a round sends only the sums and counts of each entry. Vectors that are null, hold null or non-finite
components or have another length than the one with the smallest id are left out. Components beyond ``LARGEST`` are
taken as that. With fewer vectors than entries, codebooks are smaller. Vectors with the same id are rows of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.sources.tables import Warehouse

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 32768.0

#: Bounds are stored anew after a round that had to measure more than this share of the parts.
WORN = 0.5

#: Rounding of square roots can never turn an entry into the nearest that is not.
SLACK = 1e-9

HELD = "vec_id {0}, label {1}, vector array<bigint>, entry binary, bound binary, stamp binary, tally array<bigint>"
CODED = "vec_id {0}, label {1}, code string, error bigint"


@dataclass
class Nearest:
    """For each vector and part: its entry, the distance to the nearest other one at least, and the round of that distance."""

    entry: np.ndarray
    bound: np.ndarray
    stamp: np.ndarray


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From each row of ``parts`` to each row of ``entries``."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def assign(vectors: np.ndarray, history: list[np.ndarray], last: Nearest | None) -> tuple[Nearest, int]:
    """The nearest entries of the newest codebooks, ties to the lower index, and how many parts had to be measured in full.

    ``vectors`` is (vector, part, component); each codebook of ``history`` is (part, entry, component).
    """
    books, now = history[-1], len(history) - 1
    n, parts, _ = vectors.shape
    entries = books.shape[1]
    if last is None:
        last = Nearest(np.zeros((n, parts), np.uint8), np.full((n, parts), -1.0), np.zeros((n, parts), np.uint8))
    out = Nearest(last.entry.copy(), last.bound.copy(), last.stamp.copy())
    measured = 0
    moved = np.sqrt(np.stack([((books - old) ** 2).sum(axis=2) for old in history]).astype(np.float64))
    for p in range(parts):
        entry, stamp = last.entry[:, p], last.stamp[:, p]
        others = np.stack([np.delete(moved[:, p], e, axis=1).max(axis=1, initial=0) for e in range(entries)], axis=1)
        own = np.sqrt(((vectors[:, p] - books[p, entry]) ** 2).sum(axis=1).astype(np.float64))
        sure = own * (1 + SLACK) < last.bound[:, p] - others[stamp, entry] * (1 + SLACK)
        open_ = np.flatnonzero(~sure)
        measured += len(open_)
        if not len(open_):
            continue
        far = squared_distances(vectors[open_, p], books[p])
        best = far.argmin(axis=1)
        far[np.arange(len(open_)), best] = np.iinfo(np.int64).max
        out.entry[open_, p], out.stamp[open_, p] = best, now
        out.bound[open_, p] = np.sqrt(far.min(axis=1).astype(np.float64)) * (1 - SLACK)
    return out, measured


def tally(vectors: np.ndarray, entry: np.ndarray, entries: int) -> np.ndarray:
    """Sums and, last, the count of the parts at each entry: (part, entry, component + 1)."""
    n, parts, width = vectors.shape
    out = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for p in range(parts):
        np.add.at(out[p, :, :width], entry[:, p], vectors[:, p])
        out[p, :, width] = np.bincount(entry[:, p], minlength=entries)
    return out


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, parts, -1)


def _nearest(batch: pa.RecordBatch, parts: int) -> Nearest | None:
    """What is stored with each row; None for rows that have not been measured."""
    if batch.column("entry").null_count:
        return None
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, parts)
    return Nearest(column("entry", np.uint8), column("bound", np.float64), column("stamp", np.uint8))


def _blobs(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _schema(vectors: DataFrame, columns: str) -> str:
    return columns.format(*[vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")])


def usable_vectors(rows: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with whole-number components; columns for bounds are empty."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * scale))
    kept = rows.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)).where(finite)
    none = [F.lit(None).cast("binary").alias(c) for c in ("entry", "bound", "stamp")]
    return kept.select("vec_id", "label", whole.alias("vector"), *none, F.lit(None).cast("array<bigint>").alias("tally"))


def _round(vectors: DataFrame, history: list[np.ndarray], keep: bool) -> DataFrame:
    """One row of sums for each task (the last number counts measured parts), besides the vectors with new bounds if ``keep``."""
    parts, entries, _ = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, measured, schema = 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = batch.schema
            values = _vectors(batch, parts)
            nearest, count = assign(values, history, _nearest(batch, parts))
            total, measured = total + tally(values, nearest.entry, entries), measured + count
            if keep:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], _blobs(nearest.entry), _blobs(nearest.bound), _blobs(nearest.stamp),
                                                  pa.nulls(batch.num_rows, schema.field("tally").type)], schema=schema)
        if schema is not None:
            sums = pa.array([np.append(total, measured).tolist()], schema.field("tally").type)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in schema][:-1] + [sums], schema=schema)

    return vectors.mapInArrow(run, _schema(vectors, HELD))


def fit_codebooks(vectors: DataFrame, store: Warehouse, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codebooks of every round, oldest first, and the vectors with the bounds stored last.

    The first codebooks are the vectors with the smallest ids. An entry without parts stays as it is.
    """
    seeds = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not seeds:
        return vectors, []
    width = len(seeds[0]["vector"])
    vectors = vectors.where(F.size("vector") == width)
    seeds = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    history = [np.array([s["vector"] for s in seeds], dtype=np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)]
    worn = False
    for turn in range(rounds):
        result = _round(vectors, history, worn)
        if worn:
            result = store.overwrite(result, f"bounds_{turn}")
            vectors = result.where("tally is null")
        sums = (result.where("tally is not null").select(F.posexplode("tally").alias("at", "value"))
                .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy())
        total = sums[:-1].reshape(parts, len(seeds), -1)
        count = total[:, :, -1:]
        history.append(np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), history[-1]))
        worn = not worn and sums[-1] > WORN * count.sum()
    return vectors, history


def encode(vectors: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part's entry, and the squared distance to what the code stands for."""
    parts = history[0].shape[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _vectors(batch, parts)
                entry = assign(values, history, _nearest(batch, parts))[0].entry
                error = ((values - history[-1][np.arange(parts), entry]) ** 2).sum(axis=(1, 2))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([e.tobytes().hex() for e in entry]), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(run, _schema(vectors, CODED))


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable row of ``rows`` (``vec_id, embedding, label``).

    ``label_error`` is the error of all vectors with the same label; those without one count together.
    """
    store = Warehouse.for_run(rows.sparkSession, "vector-codes")
    vectors, history = fit_codebooks(usable_vectors(rows), store)
    if not history:
        return vectors.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    coded = store.overwrite(encode(vectors, history), "codes")
    labels = store.overwrite(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(history[-1])).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding."""
    return compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
