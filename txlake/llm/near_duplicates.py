"""Exact similarity join of documents on word shingles, by a partition of the shingle universe.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles reaches a threshold. Linked sets of r and s shingles differ in at most
H = (r + s) (1 - t) / (1 + t) shingles. Hashing the universe into segments
therefore leaves at least one equal segment among any H + 1 that a set fills:
each set announces the contents of H + 1 of its segments under a 64-bit name,
and linked sets always meet under a common name. How fine the segments are
follows from the band that a set's size falls in; a set whose partners can lie
in the next band also announces segments of that band.

Which H + 1 segments a set announces is free as long as all sets follow one
order of names. Names that many documents share, such as those of common
passages, come last in it, so passages do not bring unrelated documents
together. Their counts come from all documents and affect cost alone.

Sets announce an eighth more segments than they must. A linked set therefore
shares more than that eighth with others, and sets that share less are done.

What is left is compared exactly. To avoid all pairs within a group of copies,
each set is first compared with one other, the most central that it meets. Sets
that lie outside the component of a set they meet are then compared with that
component's members in blocks of bounded size, which give links, never pairs.

Null or wordless texts have no shingles and link with nothing; a text of fewer
than five words is one shingle. Repeated rows are copies of each other. Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.company import rows_in_company
from txlake.llm.components import connected_components
from txlake.llm.keyfilter import key_filter, passing
from txlake.llm.words import mix, range_names, sequence_names, slices, split_words, texts_of, window_starts
from txlake.sources.tables import Warehouse

SHINGLE = 5
PERCENT = 75

#: Sizes at which bands of sets begin, and the fewest segments of a band.
BANDS = 4 ** np.arange(1, 32, dtype=np.int64) // 4
FEWEST_SEGMENTS = 512

#: The part of the necessary segments that is announced in addition.
SPARE = 8

#: Sets of either side that are compared in one block, and their shingles (longer texts fill a block alone).
BLOCK = 2000
BLOCK_SHINGLES = 1_500_000

#: Names counted as common: at least this often within one task, and at most so many in all.
COMMON_IN_TASK = 8
COMMON_NAMES = 100_000

#: Names that a task counts at a time, and distinct ones that it holds.
COUNTED = 400_000
HELD = 2_000_000


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle names of each text, end to end, and where each text's begin."""
    words = split_words(*texts_of(column), lower=True)
    n = words.counts
    whole = window_starts(words.first, length)[:max(0, len(words.names) - length + 1)]
    names = sequence_names(words.names, length)[whole]
    short = (n > 0) & (n < length)
    sizes = np.where(short, 1, np.maximum(n - length + 1, 0))
    doc = np.repeat(np.arange(len(n)), np.maximum(n - length + 1, 0))
    doc = np.append(doc, np.flatnonzero(short))
    names = np.append(names, range_names(words.names, words.first[:-1][short], words.first[1:][short]))
    order = np.lexsort((names, doc)) if len(sizes) > 1 else np.argsort(names)
    doc, names = doc[order], names[order]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    return names[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def shingle_slices(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of the column ``text``, worked out for a slice at a time."""
    parts = [shingle_sets(batch.column("text")) for batch in slices(texts.select(["text"]).to_batches(), "text")]
    return np.concatenate([names for names, _ in parts]), np.append(0, np.cumsum(np.concatenate([np.diff(first) for _, first in parts])))


class CommonNames:
    """Counts of the names that recur in a task, in bounded memory: when too many are held, the rarest go."""

    def __init__(self) -> None:
        self.names = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.new: list[np.ndarray] = []

    def add(self, names: np.ndarray) -> None:
        self.new.append(names)
        if sum(map(len, self.new)) > COUNTED:
            self.count()

    def count(self) -> None:
        fresh, often = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *self.new]), return_counts=True)
        self.new = []
        at = np.minimum(np.searchsorted(self.names, fresh), max(len(self.names) - 1, 0))
        held = self.names[at] == fresh if len(self.names) else np.zeros(len(fresh), dtype=bool)
        self.counts[at[held]] += often[held]
        names, counts = np.append(self.names, fresh[~held]), np.append(self.counts, often[~held])
        if len(names) > HELD:
            keep = counts > np.partition(counts, len(counts) - HELD // 2)[len(counts) - HELD // 2]
            names, counts = names[keep], counts[keep]
        order = np.argsort(names, kind="stable")  # merges the two sorted halves
        self.names, self.counts = names[order], counts[order]


def set_names(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set, whatever order its members came in; 0 for the empty set."""
    total = np.append(np.uint64(0), np.cumsum(mix(names ^ np.uint64(0x5851F42D4C957F2D))))
    sums = total[first[1:]] - total[first[:-1]]
    return np.where(np.diff(first) > 0, mix(sums + np.diff(first).astype(np.uint64)), np.uint64(0))


def segment_names(names: np.ndarray, first: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the filled segments of each set under its ``band`` (none below 0), and the set of each."""
    sizes = np.diff(first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    used = band[doc] >= 0
    doc, names = doc[used], names[used]
    segments = np.maximum(BANDS[np.maximum(band, 0) + 1] // 2, FEWEST_SEGMENTS).astype(np.uint64)
    segment = ((names >> np.uint64(32)) * segments[doc]) >> np.uint64(32)  # rises with the name, so each is one run
    new = np.ones(len(names), dtype=bool)
    new[1:] = (segment[1:] != segment[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    content = np.add.reduceat(mix(names ^ np.uint64(0x14057B7EF767814F)), at)
    place = (band[doc[at]].astype(np.uint64) << np.uint64(40)) + segment[at]
    return mix(content ^ mix(place)), doc[at]


def bands_of(sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each turn, every set's band (or -1) and how many segments it must announce there."""
    band = np.searchsorted(BANDS, sizes, side="right") - 1
    top = BANDS[np.maximum(band, 0) + 1] - 1
    largest = sizes * 100 // percent
    differ = 100 - percent, 100 + percent
    for at, partner in ((band, np.minimum(largest, top)), (np.where((band >= 0) & (largest > top), band + 1, -1), largest)):
        most = (sizes + partner) * differ[0] // differ[1]
        yield at, most + most // SPARE + 1


def announced(keys: np.ndarray, doc: np.ndarray, needed: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which segment names are announced: the first ``needed`` of each set, common names last."""
    rank = np.zeros(len(keys), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        rank = np.where(common[at] == keys, counts[at], 0)
    order = np.lexsort((rank, doc))  # stable: names of one count stay in segment order
    sizes = np.bincount(doc, minlength=len(needed))
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros(len(keys), dtype=bool)
    out[order[place < needed[doc]]] = True
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _first_seen(names: np.ndarray, seen: set[int]) -> np.ndarray:
    return np.array([x not in seen and not seen.add(x) for x in names.tolist()], dtype=bool)


def describe_sets(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, text_key, size, name`` of every document's set, and the common segment names of each task, with
    their count below zero as ``size``."""
    fields = ["doc_id", "text_key", "size", "name"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        common = CommonNames()
        for batch in slices(batches, "text"):
            names, first = shingle_sets(batch.column("text"))
            own, sizes = set_names(names, first), np.diff(first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), _signed(own)], fields)
            fresh = _first_seen(own, seen)
            for band, _ in bands_of(sizes, percent):
                common.add(segment_names(names, first, np.where(fresh, band, -1))[0])
        common.count()
        often = common.counts >= COMMON_IN_TASK
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(-common.counts[often]), _signed(common.names[often])], fields)

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, size bigint, name bigint")


def announce_segments(docs: DataFrame, percent: int, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``segment, name``: the announced segments of each distinct set of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            names, first = shingle_sets(batch.column("text"))
            own = set_names(names, first)
            fresh = _first_seen(own, seen)
            for band, needed in bands_of(np.diff(first), percent):
                keys, doc = segment_names(names, first, np.where(fresh, band, -1))
                chosen = announced(keys, doc, needed, common, counts)
                yield pa.RecordBatch.from_arrays([_signed(keys[chosen]), _signed(own[doc[chosen]])], ["segment", "name"])

    return docs.select("text").mapInArrow(run, "segment bigint, name bigint")


def spare_segments(percent: int) -> F.Column:
    """A set of ``size`` shingles shares more announced segments than this with any set it is linked with, also the smallest."""
    return F.expr(f"(size * {100 - percent} div 100) div {SPARE}")


def meeting_sets(announcements: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``segment, name, size``: sets that share enough segments to be linked, by segment."""
    shared = rows_in_company(announcements, "segment", "name")
    enough = shared.groupBy("name").count().join(sizes, "name").where(F.col("count") > spare_segments(percent)).select("name", "size")
    return shared.join(enough, "name").select("segment", "name", "size")


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (set names ``a, b``) whose sets are similar enough, compared in full. ``texts``: ``name, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            distinct, at = np.unique(a, return_index=True)
            left, first = shingle_sets(batch.column("text_a").take(pa.array(at)))
            right, second = shingle_sets(batch.column("text_b"))
            of = np.searchsorted(distinct, a)
            keep = np.zeros(len(a), dtype=bool)
            for i, (x, p, q) in enumerate(zip(of.tolist(), second[:-1].tolist(), second[1:].tolist(), strict=True)):
                one, other = left[first[x]:first[x + 1]], right[p:q]
                if 100 * min(len(one), len(other)) >= percent * max(len(one), len(other)):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    keep[i] = 100 * common >= percent * (len(one) + len(other) - common)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    both = pairs.join(texts.select(F.col("name").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("name").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def fitting(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def central_sets(meetings: DataFrame) -> DataFrame:
    """``meetings`` with ``center``, the set of each segment that meets most others, and its ``reach`` and size."""
    crowd = meetings.groupBy("segment").agg(F.count("*").alias("crowd")).where("crowd > 1")
    reach = meetings.join(crowd, "segment").groupBy("name").agg(F.sum("crowd").alias("reach"))
    center = meetings.join(reach, "name").groupBy("segment").agg(F.max(F.struct("reach", "name", "size")).alias("center"), F.count("*").alias("crowd"))
    return meetings.join(center.where("crowd > 1"), "segment").select(
        "segment", "name", "size", F.col("center.name").alias("center"), F.col("center.reach").alias("reach"), F.col("center.size").alias("center_size"))


def likeliest_pairs(centered: DataFrame, percent: int) -> DataFrame:
    """For each set the most central one of fitting size that it meets, as ``a, b``."""
    met = centered.where((F.col("name") != F.col("center")) & fitting("size", "center_size", percent))
    return met.groupBy("name").agg(F.max(F.struct("reach", "center")).alias("best")).select(F.col("best.center").alias("a"), F.col("name").alias("b"))


def links_across(centered: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between components of sets that share a segment.

    A segment belongs to the component of its center, and a set outside that
    component is a stranger there. Strangers are compared with all sets, members
    or strangers, that have segments of the component. Two linked sets share more
    than the spare segments. These belong to no more components than either set
    has to do with, so in one of them both have at least the spare segments
    divided by that number; sets with fewer are left out there.
    """
    label = components.withColumnRenamed("node", "name")
    home = components.select(F.col("node").alias("center"), F.col("component").alias("home"))
    met = centered.groupBy("name", "size", "center").agg(F.count("*").alias("segments")).join(label, "name", "left").join(home, "center", "left")
    met = met.groupBy("name", "size", F.coalesce("component", "name").alias("component"), F.coalesce("home", "center").alias("home")).agg(
        F.sum("segments").alias("segments"))
    homes_of_set = F.count("*").over(Window.partitionBy("name"))
    near = met.withColumn("homes", homes_of_set).where(F.col("segments") * F.col("homes") > spare_segments(percent)).select("name", "component", "home", "size")
    strangers = near.where("component <> home")
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES).cast("int")
    homes = strangers.groupBy("home").agg(blocks.alias("more"))
    others = near.join(homes.select("home"), "home", "left_semi")
    parts = others.groupBy("home").agg(blocks.alias("most")).join(homes, "home")
    block = F.pmod(F.xxhash64("name"), F.lit(1 << 30))
    left = strangers.join(parts, "home").select("home", "name", "component", F.lit(True).alias("stranger"), (block % (F.col("more") + 1)).alias("x"),
                                                F.explode(F.expr("sequence(0L, cast(most AS bigint))")).alias("y"))
    right = others.join(parts, "home").select("home", "name", "component", F.lit(False).alias("stranger"),
                                              F.explode(F.expr("sequence(0L, cast(more AS bigint))")).alias("x"), (block % (F.col("most") + 1)).alias("y"))

    def run(block: pa.Table) -> pa.Table:
        side = block.column("stranger").to_numpy()
        name, component = block.column("name").to_numpy(), block.column("component").to_numpy()
        shingles, first = shingle_slices(block)
        size, row = np.diff(first), np.repeat(np.arange(len(name)), np.diff(first))
        both = np.intersect1d(shingles[side[row]], shingles[~side[row]])
        column = np.searchsorted(both, shingles)
        column[column == len(both)] = 0
        known = both[column] == shingles if len(both) else np.zeros(len(shingles), dtype=bool)
        ours, theirs = np.flatnonzero(side), np.flatnonzero(~side)
        place = np.cumsum(side) * side + np.cumsum(~side) * ~side - 1
        common = np.zeros((len(ours), len(theirs)), dtype=np.float32)
        for start in range(0, len(both), 4096):
            now = known & (column >= start) & (column < start + 4096)
            tables = [np.zeros((n, 4096), dtype=np.float32) for n in (len(ours), len(theirs))]
            for table, of in zip(tables, (now & side[row], now & ~side[row]), strict=True):
                table[place[row[of]], column[of] - start] = 1
            common += tables[0] @ tables[1].T
        union = size[ours][:, None] + size[theirs] - common
        i, j = np.nonzero((100 * common >= percent * union) & (component[ours][:, None] != component[theirs]))
        _, one = np.unique(np.stack([i, component[theirs[j]]]), axis=1, return_index=True)  # one link into each component
        return pa.table({"a": name[ours[i[one]]], "b": name[theirs[j[one]]]})

    rows = left.unionByName(right).join(texts, "name")
    return rows.groupBy("home", "x", "y").applyInArrow(run, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, component`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least doc_id that can be reached over links of at
    least ``percent`` per cent similarity; a document without links has its own.
    ``component`` names the group also where unrelated texts share a doc_id.
    """
    store = Warehouse.for_run(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    described = store.overwrite(describe_sets(docs, percent), "sets")
    sets = described.where("size >= 0")
    common = described.where("size < 0").groupBy("name").agg((-F.sum("size")).alias("n")).orderBy(F.desc("n"), "name").limit(COMMON_NAMES).toArrow()
    names, counts = common.column("name").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(names)
    sizes = store.overwrite(sets.where("size > 0").select("name", "size").distinct(), "sizes")
    meetings = store.overwrite(meeting_sets(announce_segments(docs, percent, names[order], counts[order]), sizes, percent), "meetings")
    centered = store.overwrite(central_sets(meetings), "centered")
    keys = sets.groupBy("name").agg(F.min("text_key").alias("text_key")).join(centered.select("name").distinct(), "name")
    met = passing(docs.select("text_key", "text"), "text_key", key_filter(keys, "text_key")).join(keys, "text_key")
    texts = store.overwrite(met.dropDuplicates(["name"]).select("name", "text"), "texts")
    links = store.overwrite(similar_pairs(likeliest_pairs(centered, percent), texts, percent), "central_links")
    components = connected_components(links, store, "central_components")
    across = store.overwrite(links_across(centered, components, texts, percent), "other_links")
    if not across.isEmpty():
        components = connected_components(links.unionByName(across), store, "components")
    labelled = sets.join(components.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    least = labelled.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "component")


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of least doc_id, and of repeated rows one.

    Only rows that may have to go are shuffled with their text; the others stay where they are.
    """
    groups = near_duplicate_components(docs, percent)
    alone = F.when(F.col("n_shingles") > 0, None).otherwise(F.struct("doc_id", "text_key"))  # texts without words are in no group
    staying = groups.where("doc_id IS NOT NULL").groupBy("component", alone.alias("alone")).agg(
        F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.*", F.lit(True).alias("stays"))
    rows = groups.where("doc_id IS NOT NULL").groupBy("doc_id", "text_key").count().join(staying, ["doc_id", "text_key"], "left")
    touched = Warehouse.for_run(docs.sparkSession, "near-duplicates").overwrite(
        rows.where("stays IS NULL OR count > 1").select("doc_id", "text_key", "stays"), "touched")
    table = key_filter(touched, "doc_id")
    going = touched.where("stays IS NULL")
    maybe = passing(docs, "doc_id", table)
    same = (maybe["doc_id"] == going["doc_id"]) & (F.xxhash64(maybe["text"]) == going["text_key"])
    return passing(docs, "doc_id", table, wanted=False).unionByName(maybe.join(going, same, "left_anti").dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_components(docs).select("doc_id", "n_shingles", "component_id")
