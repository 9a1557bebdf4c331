"""Groups of identical texts against plain Python, over small rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from txlake.llm.exact_duplicates import equal_texts


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        free = True
        for doc in ids:
            stays = free and doc == keep
            free = free and not stays
            out.append((doc, keep, len(ids), stays, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_equal_texts(spark):
    long = "long text " * 3000
    texts = [None, "", "", " ", "a", "a", "ab", "ab ", "é" * 40, "é" * 40, "e" * 64, "e" * 64, "e" * 65, "e" * 128, long, long, long + "x", long[:-1]]
    rows = list(enumerate(texts)) + [(4, "a"), (5, "a"), (None, "a"), (None, None), (77, "ab"), (77, "zz"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in rows], "doc_id bigint, text string, group_size int, branch string")
    for slices in ({}, {"first_slice": 3, "growth": 2}):
        got = equal_texts(docs.repartition(3), **slices)
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_one_text_in_most_rows_and_no_rows(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('text ', id), repeat('same ', 30)) as text")
    got = {r["doc_id"]: r for r in equal_texts(docs).collect()}
    assert len(got) == 3000 and sum(r["kept"] for r in got.values()) == 1001
    assert got[1]["keep_id"] == 2999 and got[1]["group_size"] == 2000
    assert equal_texts(docs.limit(0)).count() == 0
