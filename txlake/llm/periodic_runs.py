"""Periodic runs: stretches of words that repeat one block over and over, such as stuck generators and copied rows leave.

A run is a stretch whose words equal those ``period`` places on, for the smallest such period, at least ``REPEATS`` times
as long as the period and at least ``SHORTEST`` words, that no neighbouring word extends.

Two places of a text form a maximal pair if the same words follow both, up to a word that differs, and different words
come before them. If the places are no further apart than a third of what they share, the pair is exactly a run of four
or more periods: no extension is needed, as both ends are known to differ. The pairs come from the tree of common
beginnings (LCP intervals) of the text's sorted suffixes, taken from the deepest up: each interval joins the places of
its parts, smaller into larger, and each place joined is compared with the nearest places on either side that it meets.
Places with the same word before them are of one class and form no pair. Longer distances between the same ends are
multiples of the period and fall away at the end.

Each text is handled whole, in one task. Null texts have no words. Repeated rows get the same result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.llm.repeats import kept_texts
from txlake.llm.suffixes import sort_suffixes
from txlake.llm.words import Words, slices, split_words, texts_of

REPEATS = 4
SHORTEST = 6

FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Places:
    """Sorted numbers in parts of bounded size, so that adding one never moves many."""

    MOST = 1024

    def __init__(self, place: int):
        self.parts = [[place]]
        self.least = [place]
        self.size = 1

    def beside(self, place: int) -> tuple[int | None, int | None]:
        """The nearest numbers below and above one that is not held."""
        k = max(bisect_left(self.least, place) - 1, 0)
        part = self.parts[k]
        at = bisect_left(part, place)
        before = part[at - 1] if at else None
        if at < len(part):
            return before, part[at]
        return before, self.least[k + 1] if k + 1 < len(self.least) else None

    def add(self, place: int) -> None:
        k = max(bisect_left(self.least, place) - 1, 0)
        part = self.parts[k]
        insort(part, place)
        self.least[k] = part[0]
        self.size += 1
        if len(part) > self.MOST:
            half = len(part) // 2
            self.parts[k:k + 1] = [part[:half], part[half:]]
            self.least.insert(k + 1, part[half])

    def __iter__(self) -> Iterator[int]:
        for part in self.parts:
            yield from part


def maximal_pairs(order: list[int], common: list[int], before: np.ndarray, repeats: int) -> list[tuple[int, int, int]]:
    """``(place, distance, shared words)`` of maximal pairs whose distance is at most ``1 / (repeats - 1)`` of what they share.

    ``order`` and ``common`` describe neighbouring suffixes (the first ``common`` is unused), ``before`` the word ahead of each place.
    """
    pairs = []
    open_ = [(0, Places(order[0]))]  # intervals from the shallowest to the deepest, with what each shares with the one before
    for k in range(1, len(order) + 1):
        depth = common[k] if k < len(order) else 0
        while len(open_) > 1 and open_[-1][0] >= depth:
            shared, small = open_.pop()
            above, large = open_.pop()
            if small.size > large.size:
                small, large = large, small
            reach = shared // (repeats - 1)
            for place in small:
                for other in large.beside(place):
                    if other is not None and abs(place - other) <= reach and before[place] != before[other]:
                        pairs.append((min(place, other), abs(place - other), shared))
            for place in small:
                large.add(place)
            open_.append((above, large))
        if k < len(order):
            open_.append((depth, Places(order[k])))
    return pairs


def find_runs(words: Words, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, sorted, with starts counted over all texts of ``words``."""
    _, ids = np.unique(words.names, return_inverse=True)
    least = min(max((repeats - 1) * p, shortest - p) for p in range(1, shortest + 1))
    order, common = sort_suffixes(ids, words.first, least)
    before = np.append(-1, ids[:-1])[:len(ids)]
    starts = words.first[:-1][np.diff(words.first) > 0]
    before[starts] = -1
    deep = common >= least
    begins = np.flatnonzero(deep & ~np.append(False, deep[:-1])[:len(deep)]) - 1
    ends = np.flatnonzero(deep & ~np.append(deep[1:], False)[:len(deep)]) + 1
    pairs = []
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        pairs += maximal_pairs(order[a:b].tolist(), common[a:b].tolist(), before, repeats)
    if not pairs:
        return np.zeros((0, 3), dtype=np.int64)
    start, period, shared = np.array(pairs, dtype=np.int64).T
    length = shared + period
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    keep = (length >= shortest) & np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))
    runs = np.stack([start, length, period], axis=1)[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and its text ``collapsed``: each run keeps its first period.

    The words kept are joined by single spaces. ``docs`` has ``doc_id, text``; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(*texts_of(batch.column("text")))
            found = find_runs(words, repeats, shortest)
            start, length, period = found.T
            edge = np.zeros(len(words.names) + 1, dtype=np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            doc = np.searchsorted(words.first, start, side="right") - 1
            rows = pa.StructArray.from_arrays([pa.array(start - words.first[doc]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32()), rows)
            texts = pa.array(kept_texts(words, np.cumsum(edge[:-1]) > 0), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], ["doc_id", "runs", "collapsed"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest (of equals the first, then the one of smallest period), and digests
    of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
