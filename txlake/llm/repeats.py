"""Removal of long passages that occur more than once, in one document or in several.

A window of 35 words is repeated when the same words start anywhere else; all
words of repeated windows go. Windows are judged on the input as it is.

Comparing all windows would shuffle a name for every word. Instead documents
are first parsed into symbols that arise wherever the same words do
(``recompression``), about one for six words. A window can only be repeated if
all symbols fixed by its words are; those symbols are found by one shuffle, and
only the windows left, mostly real repeats, are then compared by name.

Names are 64-bit fingerprints. Equal texts are handled as one text that is
repeated as a whole. Null texts and texts without words keep nothing and lose
nothing. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.company import rows_in_company
from txlake.llm.keyfilter import key_filter, passing
from txlake.llm.recompression import parse
from txlake.llm.words import Words, mix, sequence_names, slices, split_words, texts_of, window_starts
from txlake.sources.tables import Warehouse

WINDOW = 35
ROUNDS = 6

NAMED = "name bigint, text_key bigint"
REPORT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _by_text(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names of each text with their text, and for each given name whether its text has it more than once."""
    order = np.lexsort((names, doc))
    n, d = names[order], doc[order]
    new = np.ones(len(n), dtype=bool)
    new[1:] = (n[1:] != n[:-1]) | (d[1:] != d[:-1])
    again = np.zeros(len(n), dtype=bool)
    again[order] = ~new | np.append(~new[1:], False)[:len(n)]
    return n[new], d[new], again


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of what a repeated window must share: symbols within a window's reach, and windows without any symbol.

    Returns the names, where the context of each begins and ends, and their texts.
    """
    symbols = parse(words.names, words.first, ROUNDS)
    near = symbols.end - symbols.start <= window
    start, end, names = symbols.start[near], symbols.end[near], symbols.names[near]
    n = len(words.names)
    whole = np.flatnonzero(window_starts(words.first, window)[:max(0, n - window + 1)])
    soonest = np.full(n + 1, n + window + 1)
    np.minimum.at(soonest, start, end)
    soonest = np.minimum.accumulate(soonest[::-1])[::-1]
    bare = whole[soonest[whole] > whole + window]
    start, end = np.append(start, bare), np.append(end, bare + window)
    names = np.append(names, mix(sequence_names(words.names, window)[bare] + np.uint64(1)))
    return names, start, end, np.searchsorted(words.first, start, side="right") - 1


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """``name, text_key`` for the anchors of each distinct text of a task; twice where the text repeats it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in distinct_texts(batches):
            words = split_words(*texts_of(batch.column("text")))
            names, _, _, doc = window_anchors(words, window)
            own, of, _ = _by_text(names, doc)
            yield pa.RecordBatch.from_arrays([_signed(own), batch.column("text_key").take(pa.array(of))], ["name", "text_key"])

    return docs.select("text_key", "text").mapInArrow(run, NAMED)


def distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        fresh = [k not in seen and not seen.add(k) for k in batch.column("text_key").to_pylist()]
        yield batch.filter(pa.array(fresh, pa.bool_()))


def shared_names(named: DataFrame) -> DataFrame:
    """``text_key, names``: for each text, those of its names that other rows have as well."""
    shared = rows_in_company(named, "name")
    return shared.groupBy("text_key").agg(F.collect_set("name").alias("names"))


def _known(batch: pa.RecordBatch, names: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which names are in their text's list ``names``."""
    lists = batch.column("names")
    sizes = np.nan_to_num(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
    listed = lists.flatten().to_numpy().view(np.uint64)
    salt = mix(np.arange(batch.num_rows).astype(np.uint64))
    return np.isin(names ^ salt[doc], listed ^ np.repeat(salt, sizes))


def candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """``name, text_key`` of windows all of whose anchors are repeated. ``texts``: ``text_key, text, names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in distinct_texts(batches):
            words = split_words(*texts_of(batch.column("text")))
            names, start, end, doc = window_anchors(words, window)
            _, _, again = _by_text(names, doc)
            lone = ~again & ~_known(batch, names, doc)
            n = len(words.names)
            barred = np.zeros(n + 1, dtype=np.int64)  # windows that hold a lone anchor begin from end - window to start
            np.add.at(barred, np.maximum(end[lone] - window, 0), 1)
            np.add.at(barred, start[lone] + 1, -1)
            open_ = window_starts(words.first, window) & (np.cumsum(barred[:-1]) == 0)
            at = np.flatnonzero(open_[:max(0, n - window + 1)])
            own, of, _ = _by_text(sequence_names(words.names, window)[at], np.searchsorted(words.first, at, side="right") - 1)
            yield pa.RecordBatch.from_arrays([_signed(own), batch.column("text_key").take(pa.array(of))], ["name", "text_key"])

    return texts.mapInArrow(run, NAMED)


def repeated_words(words: Words, window: int, known: Callable[[np.ndarray, np.ndarray], np.ndarray], copied: np.ndarray) -> np.ndarray:
    """Which words lie in a repeated window: one that its text has twice, that is ``known``, or of a copied text."""
    n = len(words.names)
    at = np.flatnonzero(window_starts(words.first, window)[:max(0, n - window + 1)])
    doc = np.searchsorted(words.first, at, side="right") - 1
    names = sequence_names(words.names, window)[at]
    hit = at[_by_text(names, doc)[2] | copied[doc] | known(names, doc)]
    edge = np.zeros(n + window + 1, dtype=np.int64)
    edge[hit] += 1
    edge[hit + window] -= 1
    return np.cumsum(edge)[:n] > 0


def kept_texts(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words left of each text, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    doc = np.searchsorted(words.first, kept, side="right") - 1
    size = words.end[kept] - words.start[kept] + 1
    total = np.append(0, np.cumsum(size))
    out = np.full(total[-1], 0x20, dtype=np.uint8)
    source = np.arange(total[-1]) + np.repeat(words.start[kept] - total[:-1], size)
    inner = np.ones(total[-1], dtype=bool)
    inner[total[1:] - 1] = False
    out[inner] = words.data[source[inner]]
    edges = total[np.searchsorted(doc, np.arange(len(words.first)))]
    return [out[a:max(a, b - 1)].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def report_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs`` (``doc_id, text``)."""
    store = Warehouse.for_run(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    anchored = store.overwrite(shared_names(anchors(docs, window)), "anchors")
    texts = passing(docs, "text_key", key_filter(anchored, "text_key")).drop("doc_id").join(anchored, "text_key")
    found = store.overwrite(shared_names(candidate_windows(texts.select("text_key", "text", "names"), window)), "windows")
    copied = docs.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    known = store.overwrite(found.join(copied, "text_key", "full"), "known")
    table = key_filter(known, "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(*texts_of(batch.column("text")))
            removed = repeated_words(words, window, lambda names, doc, b=batch: _known(b, names, doc),
                                     pc.fill_null(batch.column("copied"), False).to_numpy(zero_copy_only=False))
            total = np.append(0, np.cumsum(removed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(np.diff(total[words.first])),
                 pa.array([hashlib.sha256(t).hexdigest() for t in kept_texts(words, removed)], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    alone = passing(docs, "text_key", table, wanted=False).select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("names"), F.lit(False).alias("copied"))
    others = passing(docs, "text_key", table).join(known, "text_key", "left").select("doc_id", "text", "names", "copied")
    return alone.mapInArrow(run, REPORT).unionByName(others.mapInArrow(run, REPORT))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return report_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
