"""Sorted suffixes of word sequences, and the lengths of the beginnings that neighbours share."""

from __future__ import annotations

import numpy as np


def sort_suffixes(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the documents ``words[first[d]:first[d + 1]]`` in an order that keeps equal beginnings together.

    Returns ``order``, the first word of each suffix, and ``common``: how many words each shares with the suffix before
    it, never across documents. A common beginning that is surely shorter than ``least`` is given as 0.

    Prefix doubling: suffixes are ranked by their first 1, 2, 4, ... words, and only those still tied are sorted again.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sizes = np.diff(first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    stop = np.repeat(first[1:], sizes)
    key = doc * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    slots = np.arange(n)  # places in the order that are still tied
    rank = np.full(n + 1, -1, dtype=np.int64)
    apart = np.zeros(n, dtype=np.int64)  # how many first words had been compared when a place was told from the one before it
    levels: list[np.ndarray] = []
    key, length = key[order], 0
    while len(slots):
        new = np.ones(len(slots), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (slots[1:] != slots[:-1] + 1)
        told = slots[new]
        apart[told[apart[told] == 0]] = max(length, 1)
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        levels.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        tied = ~new | np.append(~new[1:], False)
        slots, length = slots[tied], max(2 * length, 1)
        at = order[slots]
        after = np.where(at + length < stop[at], rank[np.minimum(at + length, n)], -1)
        key = rank[at] * (n + 1) + after + 1
        by = np.argsort(key, kind="stable")
        order[slots], key = at[by], key[by]
    common = np.zeros(n, dtype=np.int64)
    near = np.flatnonzero(2 * apart >= least)
    near = near[near > 0]
    a, b = order[near - 1], order[near]
    near, a, b = (x[doc[a] == doc[b]] for x in (near, a, b))
    shared = np.zeros(len(near), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        left, right = np.minimum(a + shared, n), np.minimum(b + shared, n)
        shared += np.where((levels[k][left] == levels[k][right]) & (left < n) & (right < n), 1 << k, 0)
    common[near] = shared
    return order, common
