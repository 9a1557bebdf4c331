"""The lasting store: loads, replays, refreshes, corrections and withdrawals against builds from scratch."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txlake.config import FEEDS
from txlake.operators.validation import GateError
from txlake.plans import silver
from txlake.plans.loads import load_exports
from txlake.sources.feeds import LINEAGE_COLUMNS, read_exports, read_feeds, write_csv_feed
from txlake.sources.tables import Warehouse

KEYED = ["transaction_key", "source_system", "city", "card_type", "status", "amount"]


def new_root() -> str:
    return tempfile.mkdtemp(prefix="txlake-store-")


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def keys(df):
    return {r[0] for r in df.select("transaction_key").collect()}


def test_csv_exports_keep_every_value(spark, scale_dir):
    root = new_root()
    for spec in FEEDS:
        feed = read_feeds(spark, scale_dir)[spec.source_system].drop(*LINEAGE_COLUMNS)
        odd = spark.createDataFrame([tuple({"status": 'a "b", \\c', "city": "", "time": None, "card_type": "x\\"}.get(c) for c in feed.columns)], feed.schema)
        feed = feed.unionByName(odd)  # made up for the test: quotes, commas and backslashes
        write_csv_feed(feed, f"{root}/{spec.source_system}")
        assert same(read_exports(spark, f"{root}/{spec.source_system}", spec).drop(*LINEAGE_COLUMNS), feed)
    assert read_exports(spark, f"{root}/nothing", FEEDS[0]).count() == 0


def test_a_lost_clean_row_is_noticed(spark, scale_dir, monkeypatch):
    whole = silver.flag_frames
    lost = whole(read_feeds(spark, scale_dir)).where("reject_reason is null").select("_source_file").first()[0]
    monkeypatch.setattr(silver, "flag_frames", lambda *a: whole(*a).where((F.col("_source_file") != lost) | F.col("reject_reason").isNotNull()))
    with pytest.raises(GateError, match="came in"):
        silver.build_silver(spark, scale_dir, Warehouse(spark, new_root()), collapse=True)


def test_command_line_keeps_a_store(spark, scale_dir, capsys):
    from txlake.__main__ import main
    root = new_root()
    small = read_feeds(spark, scale_dir)["trx_small"].drop(*LINEAGE_COLUMNS)
    write_csv_feed(small, f"{root}/exports/trx_small")
    main(["load", "--exports", f"{root}/exports", "--store", f"{root}/store"])
    main(["replay", "--ceiling", "50000000", "--store", f"{root}/store"])
    main(["correct-cities", "--store", f"{root}/store"])
    out = capsys.readouterr().out
    assert "dim_location" in out and "recovered" in out
    with pytest.raises(SystemExit):
        main(["load", "--store", root])
