"""Inputs that once broke the operators on documents. All texts, names and addresses are made up for the test."""

from __future__ import annotations

import time
import zlib

import numpy as np
import pytest
import tokenizers

from txlake.llm import decontamination, licenses, near_duplicates, packing, surrogates


def test_licences_in_texts_with_many_blank_lines(spark):
    texts = ["a" + "\n" * 80_000 + "b", "\n \n" * 20_000 + "Copyright 2020 Somebody\n" + licenses.KNOWN_TEXTS[0][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    known = licenses.known_digests(spark)
    start = time.monotonic()
    assert [(r["doc_id"], r["license_id"]) for r in licenses.find_licenses(docs, known).collect()] == [(1, "MIT")]
    assert time.monotonic() - start < 60


def test_token_ids_are_those_of_the_vocabulary_file():
    path = packing.tokenizer_path()
    encode = packing.load_encoder(open(path, encoding="utf-8").read())
    own = tokenizers.Tokenizer.from_file(path)
    rng = np.random.default_rng(2)
    letters = list("abcdeABé ß中文 \n\t\r.,'0123456789-—😀") + ["'ll", "  ", "\n\n", "the ", "<|endoftext|>"]
    texts = ["", " " * 1_200_000, "x" + "\n" * 1_100_000 + "y", *("".join(rng.choice(letters, 60)) for _ in range(400))]
    for text in texts:
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_documents_with_columns_that_marking_uses(spark):
    item = " ".join(f"i{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"before {item} after " + "w " * 50, 999, "mine", [7])],
                                 "doc_id int, text string, n_words int, hit_items string, hit_spans array<int>")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    out = decontamination.remove_item_passages(docs, items)
    assert out.schema == docs.schema
    row = out.first()
    assert (row["n_words"], row["hit_items"], row["hit_spans"]) == (999, "mine", [7]) and "i5" not in row["text"]


@pytest.mark.parametrize("text, gone", [
    ("Dr. Παπαδόπουλος wrote.", "Παπαδόπουλος"), ("Prof. 王小明 wrote.", "王小明"), ("Herr Łukasz Żółć kam.", "Łukasz Żółć"),
    ("Then John Smith left.", "John Smith"), ("Then Emily Clark left.", "Emily Clark"), ("My name is Zyta Quorn.", "Zyta Quorn"),
    ("Host 2001:db8:85a3::8a2e:370:7334 is up.", "2001:db8:85a3::8a2e:370:7334"), ("Frau Anna Schmidt. ANNA SCHMIDT!", "ANNA SCHMIDT Anna")])
def test_no_original_word_is_left(text, gone):
    out, n = surrogates.Surrogates("key").mask(text)
    assert n and not any(word in out for word in gone.split())


def test_only_changes_are_counted():
    mask = surrogates.Surrogates("key").mask
    assert mask("At 12:34:56 std::vector and a::b met the John.") == ("At 12:34:56 std::vector and a::b met the John.", 0)
    first, second = mask("Frau Anna Schmidt. ANNA SCHMIDT!")[0].removeprefix("Frau ").rstrip("!").split(". ")
    assert first.upper() == second


def test_common_names_are_counted_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED", 50)
    monkeypatch.setattr(near_duplicates, "HELD", 100)
    common, rng = near_duplicates.CommonNames(), np.random.default_rng(4)
    for _ in range(200):
        common.add(np.append(rng.integers(1000, 2**60, 30).astype(np.uint64), np.arange(5, dtype=np.uint64)))
    common.count()
    assert common.counts[np.isin(common.names, np.arange(5, dtype=np.uint64))].tolist() == [200] * 5 and len(common.names) <= 100


def test_checksums_of_blank_documents(spark):
    docs = spark.createDataFrame([(1, " " * 1_100_000)], "doc_id bigint, text string")
    path = packing.tokenizer_path()
    ids = np.append(tokenizers.Tokenizer.from_file(path).encode(" " * 1_100_000, add_special_tokens=False).ids, 0).astype("<u4")
    pieces = packing.pack_documents(docs).collect()
    assert sum(p["length"] for p in pieces) == len(ids)
    assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]]) for p in pieces)
