"""What a row costs when it is shuffled and stored."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txlake.operators.cleaning import transaction_key
from txlake.operators.conform import SILVER_COLUMNS, SILVER_SCHEMA, collapse_content, collapse_repeats, pack, unpack
from txlake.sources.tables import Warehouse


def silver_row(n: int, **values) -> tuple:
    """A silver row made up for the test."""
    row = {"transaction_key": f"{n:064x}", "source_system": "trx_10k", "id": n, "amount": Decimal("-1.50"), "is_debt": True,
           "transaction_date": dt.date(2025, 5, 1), "hour": 23, "minute": 59, "second": 58, "_source_file": "a"}
    return tuple((row | values).get(c) for c in SILVER_COLUMNS)


def test_packed_rows_come_back_as_they_were(spark):
    no_time = dict.fromkeys(("transaction_date", "hour", "minute", "second"))
    rows = [silver_row(1), silver_row(2, **no_time), silver_row(3, transaction_date=dt.date(1, 1, 1), hour=0, minute=0, second=1),
            silver_row(4, transaction_date=dt.date(9999, 12, 31)), silver_row(5, amount=None, is_debt=None),
            silver_row(6, transaction_date=dt.date(1969, 12, 31), hour=0, minute=0, second=0, amount=Decimal("0.00"), is_debt=False)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    packed = pack(silver)
    assert dict(packed.dtypes)["transaction_key"] == "binary"
    back = unpack(packed, SILVER_COLUMNS)
    assert back.dtypes == silver.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_known_keys_are_left_out_and_the_first_copy_stays(spark):
    silver = spark.createDataFrame([silver_row(1), silver_row(2, _source_file="b"), silver_row(2), silver_row(3)], SILVER_SCHEMA)
    known = silver.where("id = 3")
    assert sorted(map(tuple, collapse_repeats(silver, known=known).collect())) == [silver_row(1), silver_row(2)]


def test_content_keys_are_told_apart_by_half_and_come_back_whole(spark):
    rows = [silver_row(1, city="Tehran"), silver_row(1, city="Tehran", _source_file="b"), silver_row(2, status="Success"), silver_row(3)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA).withColumn("transaction_key", transaction_key(F.col("source_system")))
    cut = silver.withColumn("transaction_key", F.concat(F.substring("transaction_key", 1, 32), F.lit("0" * 32)))
    found = collapse_content(cut, known=silver.where("id = 3")).collect()
    assert sorted(found) == sorted(collapse_repeats(silver, known=silver.where("id = 3")).collect())
    assert len(found) == 2


@pytest.mark.parametrize("kind", [Warehouse])
def test_a_stored_content_key_takes_little_more_than_its_32_bytes(spark, kind):
    wh = kind(spark, tempfile.mkdtemp(prefix="txlake-size-"))
    wh.overwrite(spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("transaction_key")), "keys")
    assert sum(f.stat().st_size for f in Path(wh.root).rglob("*.parquet")) < 20_000 * 40
