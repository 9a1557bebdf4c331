"""Locally consistent parsing of word sequences into named symbols.

A first round names runs of one word; further rounds name pairs of neighbours.
Every name is a fingerprint of what it stands for, and a bit of the name decides
whether a symbol may be the left or the right half of a pair. All tasks thereby
name and pair alike, and equal stretches of words have equal symbols inside, up
to a few words from their ends.

Each symbol also carries its context: the words that fix that it arises at its
place. Wherever all these words occur again, so does the symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txlake.llm.words import mix


@dataclass
class Symbols:
    """Symbols in text order: name, and the first word and the word after the last of what fixes them."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray


def parse(names: np.ndarray, first: np.ndarray, rounds: int) -> Symbols:
    """Parse the documents ``names[first[d]:first[d + 1]]``. What depends on a document's edge has a context beyond it."""
    n = len(names)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    new = np.ones(n, dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    after = np.append(at[1:], n)[:len(at)]
    size = after - at
    symbols = np.where(size > 1, mix(names[at] + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), names[at])
    start, end, doc = at - 1, after + 1, doc[at]  # a run ends where other words begin
    for turn in range(rounds):
        coin = ((mix(symbols ^ np.uint64(turn + 1)) >> np.uint64(17)) & np.uint64(1)).astype(bool)
        together = doc[1:] == doc[:-1]
        pair = np.append(coin[:-1] & ~coin[1:] & together, False)[:len(coin)]
        second = np.append(False, pair[:-1])[:len(coin)]
        alone = ~pair & ~second
        # one that stays alone does so because of the neighbour it could have joined
        right = np.append(np.where(together, end[1:], end[:-1] + 1), end[-1:] + 1)[:len(coin)]
        left = np.append(start[:1] - 1, np.where(together, start[:-1], start[1:] - 1))[:len(coin)]
        new_end = np.where(alone & coin, np.maximum(right, end), end)
        new_start = np.where(alone & ~coin, np.minimum(left, start), start)
        p = np.flatnonzero(pair)
        symbols, new_end = symbols.copy(), new_end
        symbols[p] = mix(symbols[p] * np.uint64(3) + mix(symbols[p + 1]))
        new_end[p] = np.maximum(end[p], end[p + 1])
        new_start[p] = np.minimum(start[p], start[p + 1])
        keep = ~second
        symbols, start, end, doc = symbols[keep], new_start[keep], new_end[keep], doc[keep]
    inside = (start >= first[doc]) & (end <= first[doc + 1])
    return Symbols(symbols[inside], start[inside], end[inside])
