"""Words of Arrow text columns as numpy arrays: positions, 64-bit names, and names of word sequences.

Texts are split at byte level in a few vectorised passes, which is exact for
UTF-8 because every separator is a single ASCII byte. Names are 64-bit
polynomial fingerprints, so equal words and equal sequences get equal names on
every machine without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xC2B2AE3D27D4EB4F
_BYTE_NAMES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes of letters, digits and non-ASCII characters, after A-Z became lower case.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(n, b, dtype=np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class _PowerTable:
    """Powers kept between calls and extended when a longer input comes."""

    def __init__(self, base: int):
        self.base = base
        self.table = _powers(base, 1)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.table[0]) < n:
            self.table = _powers(self.base, 1 << n.bit_length())
        return self.table[0][:n], self.table[1][:n]


_byte_powers = _PowerTable(_BASE)
_word_powers = _PowerTable(_STEP)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit name over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of some documents, in order. ``first[d]:first[d + 1]`` are the words of document ``d``."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # by document, one more than there are documents
    names: np.ndarray  # 64-bit name of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[d]:offsets[d + 1]]``; ``offsets`` starts at 0 and ends at the length."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    here = inside[1:-1]
    begins, ends = here & ~inside[:-2], here & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    begins[edges] = here[edges]
    ends[edges - 1] = here[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _byte_powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_NAMES[data] * power[:-1], out=total[1:])
    names = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, np.searchsorted(start, offsets), names)


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """The name of ``names[i:i + length]`` for each i, also across documents; the caller drops those."""
    if len(names) < length:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _word_powers.upto(len(names))
    total = np.zeros(len(names) + 1, dtype=np.uint64)
    np.cumsum(names * power, out=total[1:])
    n = len(names) - length + 1
    return mix((total[length:] - total[:n]) * inverse[:n])


def range_names(names: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The name of each ``names[start:end]``; ranges of one length are named as ``sequence_names`` does."""
    power, inverse = _word_powers.upto(len(names) + 1)
    total = np.zeros(len(names) + 1, dtype=np.uint64)
    np.cumsum(names * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Which positions begin a window of ``length`` words that lies within one document."""
    n = int(first[-1])
    inside = np.ones(n, dtype=bool)
    for back in range(1, length):
        at = first[1:] - back
        inside[at[at >= first[:-1]]] = False
    return inside


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (from 0) of a string column; a null has no bytes."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text at most (one longer text is a batch of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = texts_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
