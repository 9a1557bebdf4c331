"""Packing of documents into fixed-length token sequences by best-fit decreasing.

Every document becomes the tokens of its text and one closing token. Documents
of a full window or more are cut into full windows, which are sequences of
their own; the rest, shorter than a window, is packed with other rests: longest
first, each into the open sequence with the least room that still holds it. A
segment tree over the amounts of room finds that sequence.

Only positions, lengths and checksums leave the tokenising tasks, so the
shuffle before the packing carries a few dozen bytes a document. A null text
counts as empty, and an empty document is its closing token alone. Repeated
rows are packed once for each row. Extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.words import slices

WINDOW = 1024
CLOSING_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The rank-based encoder fails on runs of blanks and line ends well above this.
LONGEST_BLANK = 100_000

PIECE_FIELDS = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """An encoder that gives the ids of the byte-level BPE ``vocabulary`` (the text of its JSON file).

    In this vocabulary an id is also the rank of its merge, so the faster
    rank-based encoder gives the same ids as the file's own library, which
    is used for texts with very long blank stretches.
    """
    import tiktoken
    import tokenizers

    spec = json.loads(vocabulary)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = plain + [b for b in range(256) if b not in plain]
    byte_of = {chr(b if i < len(plain) else 256 + i - len(plain)): b for i, b in enumerate(shown)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    own = cache(lambda: tokenizers.Tokenizer.from_str(vocabulary))
    blank = re.compile(rf"\s{{{LONGEST_BLANK}}}")

    def encode(text: str) -> np.ndarray:
        if len(text) > LONGEST_BLANK and blank.search(text):
            return np.asarray(own().encode(text, add_special_tokens=False).ids, dtype="<u4")
        if any(s in text for s in special):
            return np.asarray(encoding.encode(text, allowed_special="all"), dtype="<u4")
        return np.asarray(encoding.encode_ordinary(text), dtype="<u4")

    return encode


class OpenSequences:
    """Open sequences by room left; a segment tree finds the least room that is enough."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.filled = [0] * (2 * self.size)  # open sequences below each node
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.size
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least room of ``length`` or more, and its room."""
        node = length + self.size
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            self.filled[node] -= 1
            node >>= 1
        return self.by_room[room].pop(), room


def best_fit(lengths: Iterator[int], window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each length; lengths come longest first."""
    opened, count = OpenSequences(window), 0
    for length in lengths:
        found = opened.take(length)
        if found is None:
            found, count = (count, window), count + 1
        sequence, room = found
        if room > length:
            opened.add(sequence, room - length)
        yield sequence, window - room


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every document's tokens in pieces: full windows, then the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(CLOSING_ID)).astype("<u4")
                rows += [(doc, at, min(window, len(ids) - at), zlib.crc32(ids[at:at + window]), len(ids))
                         for at in range(0, len(ids), window)]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECE_FIELDS)


def pack(pieces: DataFrame, window: int = WINDOW, packers: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    Each of ``packers`` tasks (default: the session's shuffle partitions) packs
    its own share, which leaves a few sequences with room in each.
    """
    spark = pieces.sparkSession
    packers = packers or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column("length").to_pylist()

        placed: list[tuple[int, int]] = []
        for place in best_fit(lengths(), window):
            placed.append(place)
            if len(placed) == waiting[0].num_rows:
                sequence, offset = np.array(placed, dtype=np.int64).T
                batch = waiting.pop(0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence + base), pa.array(offset)],
                                                 [*batch.schema.names, "sequence_id", "offset"])
                placed = []

    dealt = pieces.repartition(packers, "doc_id", "start").sortWithinPartitions(F.desc("length"), "doc_id", "start")
    return dealt.mapInArrow(run, f"{PIECE_FIELDS}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    with open(vocabulary_file or tokenizer_path(), encoding="utf-8") as f:
        vocabulary = f.read()
    return pack(token_pieces(docs, vocabulary, window), window)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
