"""Vector codes against plain Python, over small vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from txlake.llm import vector_codes
from txlake.llm.vector_codes import assign, compress_vectors


def expected(rows):
    """The same codes by measuring every distance in every round."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    parts = [[v[p * width:(p + 1) * width] for p in range(8)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0], kept[k][1]))[:16]
    books = [[parts[k][p] for k in first] for p in range(8)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(6):
        for p in range(8):
            groups = defaultdict(list)
            for v in parts:
                groups[nearest(v[p], books[p])[0]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if groups[e] else old for e, old in enumerate(books[p])]
    coded = [[nearest(v[p], books[p]) for p in range(8)] for v in parts]
    errors = defaultdict(int)
    for (_, _, label), c in zip(kept, coded):
        errors[label] += sum(d for _, d in c)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for e, _ in c), sum(d for _, d in c), errors[label], digest) for (i, _, label), c in zip(kept, coded))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "clash") for i, v, label in rows], "vec_id bigint, embedding array<float>, label int, code string")


def test_codes_match_full_measurement(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(0, 0.05, 16)).astype(np.float32).tolist(), [0, 1, None][i % 3]) for i in range(400)]
    rows += [(500 + i, rows[7][1], 1) for i in range(150)] + [(3, rows[9][1], 0), (900, [0.0] * 16, 2), (901, [0.0] * 16, 2)]
    odd = [(1000, None, 1), (-1, [float("nan")] + [0.0] * 15, 1), (-2, [float("inf")] + [0.0] * 15, 1), (-3, [None] + [0.0] * 15, None)]
    got = compress_vectors(vectors(spark, rows + odd).repartition(3))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows + odd)


def test_few_vectors_and_none(spark):
    rows = [(i, [i / 7.0] * 8, 1) for i in range(3)]
    assert sorted(map(tuple, compress_vectors(vectors(spark, rows)).collect())) == expected([(i, np.float32(v).tolist(), x) for i, v, x in rows])
    nothing = compress_vectors(vectors(spark, [(1, None, 1)]))
    assert nothing.count() == 0 and len(nothing.columns) == 5


def test_bounds_never_change_an_assignment():
    rng = np.random.default_rng(11)
    points = rng.integers(-900, 900, (600, 8, 2))
    books = points[:16].transpose(1, 0, 2)
    history, held, measured = [books], None, []
    for turn in range(9):
        held, count = assign(points, history, held)
        fresh, full = assign(points, history, None)
        assert (held.entry == fresh.entry).all() and full == points.shape[0] * 8
        measured.append(count)
        total = vector_codes.tally(points, held.entry, 16)
        history.append(np.where(total[:, :, -1:] > 0, total[:, :, :-1] // np.maximum(total[:, :, -1:], 1), history[-1]))
    assert measured[-1] < measured[0] // 2
