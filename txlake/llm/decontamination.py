"""Removal of test-set passages from training documents, by a suffix automaton of the test items.

Words are runs of letters, digits and non-ASCII characters after A-Z became
lower case. A window is 10 consecutive words of an item; a shorter item is one
window as a whole. The automaton holds every stretch of every item, so reading
a document word by word gives the longest stretch of any item that ends at each
word, and from it the windows that end there.

Where the items are too many for one automaton, they are split into blocks of a
bounded number of words; very long items are cut into pieces that overlap by all
but one word of a window, so no window is lost. Each block reads the documents
in a pass of its own, which stores only what it found, so a task never holds
more than one automaton and the driver never more than one block's texts. Of the
documents, only those with findings are then shuffled.

Null or wordless texts have no words and no hits; null or wordless items match
nothing; an item without an id hits words but is not counted among the items
found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txlake.llm.keyfilter import key_filter, passing
from txlake.llm.words import ALPHANUMERIC, Words, slices, split_words, texts_of
from txlake.sources.tables import Warehouse

WINDOW = 10

#: Words of test items that one automaton holds at most (about 1 KB a word in each Python worker).
BLOCK_WORDS = 200_000

#: Items are dealt by hash into so many parts for each block's worth of words; a block is a run of parts.
BLOCK_PARTS = 64

#: Items are cut into pieces of at most this part of a block.
PIECES = 16

#: Documents with a larger share of words from test items are dropped whole.
COVERAGE_LIMIT = 0.5

MARKS = "n_words bigint, hit_spans array<bigint>, hit_items array<string>"

Item = tuple[str | None, list[int]]
Pass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the windows that end in each state."""

    def __init__(self, items: list[Item], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.whole: dict[int, list[tuple[int, str | None]]] = {}  # short items that a state spells, by length
        self.found: dict[int, set[str | None]] = {}  # items by the state that spells a full window
        for item, words in items:
            for state, matched in self.read(words):
                if matched >= window:
                    self.found.setdefault(self._at(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(self._at(state, len(words)), []).append((len(words), item))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        self.shorter = [0] * len(self.link)  # the nearest state with a short item along the links
        for s in order:
            self.shorter[s] = self.link[s] if self.link[s] in self.whole else self.shorter[self.link[s]]
        self.window_state = [0] * len(self.link)  # the state of the last ``window`` words
        for s in order:
            if self.length[s] >= window:
                self.window_state[s] = s if self.length[self.link[s]] < window else self.window_state[self.link[s]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._split(at, word, to)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """Give the stretches of ``to`` that are no longer than through ``at`` a state of their own."""
        own = self._state(self.length[at] + 1, dict(self.next[to]))
        self.link[own], self.link[to] = self.link[to], own
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _at(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest stretch that ends there."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield state, matched

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Windows that occur in ``words``: first word, word after the last, and their items."""
        for i, (state, matched) in enumerate(self.read(words), 1):
            if matched >= self.window:
                yield i - self.window, i, self.found[self.window_state[state]]
            at = state if state in self.whole else self.shorter[state]
            while at:
                for length, item in self.whole[at]:
                    if length <= matched:
                        yield i - length, i, {item}
                at = self.shorter[at]


def words_of(column: pa.Array) -> Words:
    return split_words(*texts_of(column), separators=~ALPHANUMERIC, lower=True)


class ItemMatcher:
    """Finds the windows of test items in a batch of documents."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        words = words_of(pa.array(texts, pa.string()))
        self.vocabulary, numbers = np.unique(words.names, return_inverse=True)
        items = [(i, numbers[a:b].tolist()) for i, a, b in zip(ids, words.first[:-1], words.first[1:], strict=True)]
        self.shortest = min([window, *(len(w) for _, w in items if w)])
        joined = numbers[:-1] * len(self.vocabulary) + numbers[1:]
        self.neighbours = np.unique(joined[np.diff(np.repeat(np.arange(len(items)), words.counts)) == 0])
        self.automaton = ItemAutomaton(items, window)

    @staticmethod
    def _lookup(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return at, known[at] == keys

    def find(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """Windows by position among all words of the batch. Only stretches whose words and neighbouring pairs
        all occur in items are read by the automaton: no window lies outside them."""
        if not len(words.names):
            return
        numbers, known = self._lookup(self.vocabulary, words.names)
        _, paired = self._lookup(self.neighbours, numbers[:-1] * len(self.vocabulary) + numbers[1:])
        paired &= known[:-1] & known[1:]
        inner = words.first[(words.first > 0) & (words.first < len(numbers))]
        paired[inner - 1] = False
        begins = np.flatnonzero(known & ~np.append(False, paired))
        ends = np.flatnonzero(known & ~np.append(paired, False)) + 1
        long = ends - begins >= self.shortest
        for a, b in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
            for start, end, items in self.automaton.hits(numbers[a:b].tolist()):
                yield a + start, a + end, items


def item_pieces(items: DataFrame, window: int, most_words: int) -> DataFrame:
    """``item_id, text, n_words`` of the distinct items with words, in pieces of at most ``most_words`` words.

    Every window of an item lies whole in one of its pieces, and no piece is shorter than a window unless its item is.
    """
    words = F.filter(F.split("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"), lambda w: w != "")
    split = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct().select("item_id", words.alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(most_words - window + 1))
    pieces = split.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    piece = F.slice("words", F.col("start") + 1, F.lit(most_words))
    return pieces.select("item_id", piece.alias("piece")).select(
        "item_id", F.array_join("piece", " ").alias("text"), F.size("piece").cast("bigint").alias("n_words"))


def item_blocks(items: DataFrame, store: Warehouse, window: int = WINDOW, most_words: int = BLOCK_WORDS) -> list[DataFrame]:
    """The test items (``item_id, text``) in blocks of about ``most_words`` words at most."""
    stored = store.overwrite(item_pieces(items, window, max(2 * window, most_words // PIECES)), "items")
    total = stored.agg(F.sum("n_words")).first()[0] or 0
    if total <= most_words:
        return [stored]
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(BLOCK_PARTS * (total // most_words + 1)))
    parts = store.overwrite(stored.withColumn("part", part), "item_parts")
    starts, size = [0], 0
    for row in parts.groupBy("part").agg(F.sum("n_words").alias("n")).orderBy("part").toLocalIterator():
        if size and size + row["n"] > most_words:
            starts.append(row["part"])
            size = 0
        size += row["n"]
    return [parts.where((F.col("part") >= a) & (F.col("part") < b)) for a, b in zip(starts, [*starts[1:], 1 << 62], strict=True)]


def add_marks(batch: pa.RecordBatch, matcher: ItemMatcher | None) -> dict[str, pa.Array]:
    """``n_words``, ``hit_spans`` and ``hit_items`` of a batch: what ``matcher`` finds in ``text``, joined with the
    spans (which may overlap) and items that the batch brings."""
    words = words_of(batch.column("text"))
    edge = np.zeros(len(words.names) + 1, dtype=np.int64)
    found = [set(x) for x in batch.column("hit_items").to_pylist()]
    for first, spans in zip(words.first.tolist(), batch.column("hit_spans").to_pylist(), strict=False):
        for a, b in zip(spans[::2], spans[1::2], strict=True):
            edge[first + a] += 1
            edge[first + b] -= 1
    for a, b, ids in matcher.find(words) if matcher else ():
        edge[a] += 1
        edge[b] -= 1
        found[int(np.searchsorted(words.first, a, side="right")) - 1] |= ids
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.append(False, hit)[:-1] != hit  # where hit words begin or end
    turns[words.first[:-1][words.counts > 0]] = hit[words.first[:-1][words.counts > 0]]
    doc = np.repeat(np.arange(batch.num_rows), words.counts)
    ends = hit & np.append(turns[1:] | ~hit[1:] | (np.diff(doc) > 0), True)[:len(hit)]
    a, b = np.flatnonzero(turns & hit), np.flatnonzero(ends) + 1
    flat = np.stack([a, b], 1) - words.first[doc[a]][:, None]
    sizes = 2 * np.bincount(doc[a], minlength=batch.num_rows)
    return {"n_words": pa.array(words.counts, pa.int64()),
            "hit_spans": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat.ravel(), pa.int64())),
            "hit_items": pa.array([sorted(x - {None}) for x in found], pa.list_(pa.string()))}


def marking(kept: list[str], block: DataFrame | None, window: int) -> Pass:
    """A step that adds the marks of one block of items, or only those that the batches bring, to the columns ``kept``."""
    texts = block.select("item_id", "text").toArrow() if block is not None else None
    ids_and_texts = [texts.column(c).to_pylist() for c in ("item_id", "text")] if texts is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(*ids_and_texts, window) if ids_and_texts else None
        for batch in slices(batches, "text"):
            columns = {name: batch.column(name) for name in kept} | add_marks(batch, matcher)
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return run


def _unmarked(docs: DataFrame) -> DataFrame:
    return docs.select("*", F.array().cast("array<bigint>").alias("hit_spans"), F.array().cast("array<string>").alias("hit_items"))


def with_findings(docs: DataFrame, blocks: list[DataFrame], store: Warehouse, window: int) -> DataFrame:
    """``docs`` with the ``hit_spans`` (overlapping) and ``hit_items`` that all ``blocks`` find.

    Findings are kept by text, under two 64-bit hashes, so copies of a text have them once.
    """
    keys = ["_text_key", "_text_check"]
    named = docs.select("*", F.xxhash64("text").alias(keys[0]), F.xxhash64(F.length("text"), "text").alias(keys[1]))
    texts = _unmarked(named.where("text IS NOT NULL").select("text", *keys))
    for block in blocks:
        found = texts.mapInArrow(marking(keys, block, window), f"{keys[0]} bigint, {keys[1]} bigint, {MARKS}")
        store.append(found.where("size(hit_spans) > 0").drop("n_words").distinct(), "found")
    merged = store.read("found").groupBy(*keys).agg(
        F.flatten(F.collect_list("hit_spans")).alias("hit_spans"), F.array_distinct(F.flatten(F.collect_list("hit_items"))).alias("hit_items"))
    merged = store.overwrite(merged, "findings")
    table = key_filter(merged, keys[0])
    others = passing(named, keys[0], table).join(merged, keys, "left").drop(*keys)
    others = others.withColumns({c: F.coalesce(c, F.array().cast(t)) for c, t in (("hit_spans", "array<bigint>"), ("hit_items", "array<string>"))})
    return _unmarked(passing(named, keys[0], table, wanted=False).drop(*keys)).unionByName(others)


def mark_item_words(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
                    finish: tuple[Pass, StructType] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (disjoint [first word, word after the last) pairs, flat) and
    ``hit_items`` (ids of the items whose windows occur).

    ``finish``, a step on marked batches and its schema, runs in the workers of the last pass, so that texts
    need not go through another set of workers.
    """
    store = Warehouse.for_run(docs.sparkSession, "test-set-passages")
    kept = [f for f in docs.schema.fields if f.name not in ("n_words", "hit_spans", "hit_items")]
    docs = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    blocks = item_blocks(items, store, window, block_words)
    one = len(blocks) == 1
    run = marking([f.name for f in kept], blocks[0] if one else None, window)
    docs = _unmarked(docs) if one else with_findings(docs, blocks, store, window)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), MARKS])
    return docs.mapInArrow(lambda batches: finish[0](run(batches)), finish[1]) if finish else docs.mapInArrow(run, schema)


def hit_words(spans: str = "hit_spans") -> F.Column:
    """Words that the spans cover: the sum of their ends less that of their starts."""
    sign = F.transform(F.col(spans), lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(sign, F.lit(0).cast("bigint"), lambda total, x: total + x)


def remove_item_passages(docs: DataFrame, items: DataFrame, coverage_limit: float = COVERAGE_LIMIT, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages of test items; a document that is mostly such passages goes whole.

    Other documents keep their text byte for byte, and all columns keep their places.
    """
    schema = docs.schema
    # Names of their own keep the columns apart from those that marking adds.
    own = ["text" if n == "text" else f"column_{i}" for i, n in enumerate(schema.names)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = {i: s for i, s in enumerate(batch.column("hit_spans").to_pylist()) if s}
            kept = np.ones(batch.num_rows, dtype=bool)
            texts = batch.column("text").to_pylist() if spans else []
            for i, flat in spans.items():
                words = words_of(pa.array([texts[i]]))
                kept[i] = sum(flat[1::2]) - sum(flat[::2]) <= coverage_limit * len(words.names)
                raw, at, left = texts[i].encode(), 0, []
                for a, b in zip(flat[::2], flat[1::2], strict=True):
                    left.append(raw[at:words.start[a]])
                    at = words.end[b - 1]
                texts[i] = b"".join([*left, raw[at:]]).decode()
            columns = [pa.array(texts, pa.string()) if spans and n == "text" else batch.column(n) for n in own]
            yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(kept))

    return mark_item_words(docs.toDF(*own), items, window, finish=(cut, schema))


def item_overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found, a digest of their ids, and whether anything was hit."""
    marked = mark_item_words(docs.select("doc_id", "text"), items)
    return marked.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    return item_overlap_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
