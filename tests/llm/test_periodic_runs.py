"""Periodic runs against a search over all periods, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from txlake.llm.periodic_runs import Places, find_runs, report_runs
from txlake.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words):
    """All runs of at least four periods and six words: for each period, the stretches that keep it; smallest period wins."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def runs_of(texts):
    data = "".join(texts).encode()
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    words = split_words(np.frombuffer(data, dtype=np.uint8), offsets)
    found = find_runs(words)
    doc = np.searchsorted(words.first, found[:, 0], side="right") - 1
    return [[(s - words.first[d], n, q) for s, n, q in found[doc == d].tolist()] for d in range(len(texts))]


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_random_texts(letters):
    rng = np.random.default_rng(letters)
    texts = []
    for _ in range(1500):
        block = rng.integers(0, letters, rng.integers(1, 7)).tolist()
        words = rng.integers(0, letters, rng.integers(0, 6)).tolist() + block * int(rng.integers(0, 8)) + rng.integers(0, letters, rng.integers(0, 9)).tolist()
        texts.append(" ".join(map(str, words)))
    assert runs_of(texts) == [brute_force(t.split()) for t in texts]


def test_runs_of_self_similar_words():
    fibonacci, before = "a b", "a"
    for _ in range(12):
        fibonacci, before = f"{fibonacci} {before}", fibonacci
    texts = [fibonacci, "x " * 3000, "x y " * 2000 + "x", ("a " * 9 + "b ") * 40]
    assert runs_of(texts) == [brute_force(t.split()) for t in texts]


def test_places_stay_sorted():
    rng = np.random.default_rng(5)
    values = rng.permutation(9000).tolist()
    places = Places(values[0])
    for k, v in enumerate(values[1:], 1):
        if k % 500 == 0:
            held = sorted(values[:k])
            below, above = [x for x in held if x < v], [x for x in held if x > v]
            assert places.beside(v) == (below[-1] if below else None, above[0] if above else None)
        places.add(v)
    assert list(places) == sorted(values)


def test_report(spark):
    texts = [None, "", " \n", "one", "ha " * 6, "ha " * 5, "a b\ta b\na b a b c", "w " * 8 + "x y " * 4, "very long " * 20_000, "é ü " * 5, "c d " * 4 + "e " + "f g " * 4]
    rows = list(enumerate(texts)) + [(4, "ha " * 6), (None, "a " * 7)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, runs string")
    want = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        runs = brute_force(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc, len(runs), *top, top[0] if top[0] is None else 1000 * top[1] // top[2],
                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest()))
    got = report_runs(docs.repartition(2))
    assert got.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert report_runs(docs.limit(0)).count() == 0
