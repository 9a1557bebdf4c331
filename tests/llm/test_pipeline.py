"""The pipeline from documents to sequences over small tables: what each stage lets through."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from txlake.llm import decontamination, quality


def test_each_stage_keeps_what_it_should(spark, scale_dir):
    docs = spark.read.parquet(f"{scale_dir}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    tables = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = tables[name] = stage(spark, docs, scale_dir).cache()
        if name != "packing":
            assert docs.columns == columns and docs.count() == docs.select("doc_id").distinct().count()
    ids = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in tables.items()}
    assert set(before) > ids["quality_rules"] > ids["near_duplicates"] >= ids["benchmark_passages"] == ids["personal_data"] == ids["packing"]
    assert ids["quality_rules"] == {r["doc_id"] for r in quality.quality_verdicts(spark, scale_dir).where("kept").collect()}
    copies = Counter(before[i] for i in ids["near_duplicates"])
    assert max(copies.values()) == 1
    items = spark.read.parquet(f"{scale_dir}/benchmark.parquet")
    assert decontamination.item_overlap_report(tables["benchmark_passages"], items).where("n_hit > 0").count() == 0
    for df in tables.values():
        df.unpersist()
    pieces = corpus_pipeline.run(spark, scale_dir)
    assert {r["doc_id"] for r in pieces.collect()} == ids["packing"]
