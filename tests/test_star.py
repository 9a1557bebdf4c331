"""Dimensions, the fact and its gates, marts and retail measures, on small rows built here.

All rows in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txlake.operators import dimensions, facts, reports, retail
from txlake.operators.conform import SILVER_SCHEMA
from txlake.operators.validation import GateError, row_parity
from txlake.sources.tables import Warehouse


def test_calendar(spark):
    cal = dimensions.calendar_dimension(spark)
    assert cal.count() == 731
    rows = {r["full_date"]: r for r in cal.collect()}
    assert dt.date(2024, 2, 29) in rows
    assert (rows[dt.date(2024, 12, 30)]["week_of_year"], rows[dt.date(2024, 12, 30)]["year"]) == (1, 2024)
    assert rows[dt.date(2024, 1, 6)]["is_weekend"] and not rows[dt.date(2024, 1, 8)]["is_weekend"]
    assert rows[dt.date(2024, 1, 6)]["date_sk"] == 20240106
    assert rows[dt.date(2024, 1, 6)]["day_name"] == "Saturday"


def test_clock_dimension(spark):
    clock = dimensions.clock_dimension(spark)
    assert clock.count() == 1440
    labels = {r["hour"]: r["time_of_day"] for r in clock.filter("minute = 0").collect()}
    assert [labels[h] for h in (4, 5, 11, 12, 16, 17, 20, 21)] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]
    assert clock.filter("hour = 13 and minute = 7").first()["time_id"] == 1307


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "city_name string")


def test_numbers_follow_byte_order(spark):
    values = [f"c{i:03d}" for i in range(57)] + ["Zeta", "alpha", "تهران"]
    numbered = dimensions.number_in_order(names(spark, values), "city_name", "k", offset=10)
    got = {r["city_name"]: r["k"] for r in numbered.collect()}
    assert got == {v: 11 + i for i, v in enumerate(sorted(values, key=str.encode))}


def test_upsert_keeps_keys_and_writes_nothing_new(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="txlake-dim-"))
    assert dimensions.upsert_dimension(wh, "dim_location", names(spark, ["Qom", "Tehran"]), "city_name", "location_id")
    assert dimensions.upsert_dimension(wh, "dim_location", names(spark, ["Ahvaz", "Tehran"]), "city_name", "location_id")
    assert not dimensions.upsert_dimension(wh, "dim_location", names(spark, ["Ahvaz", "Tehran"]), "city_name",
                                           "location_id")
    got = {r["city_name"]: r["location_id"] for r in wh.read("dim_location").collect()}
    assert got == {"Qom": 1, "Tehran": 2, "Ahvaz": 3}


def silver_rows(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(SILVER_SCHEMA.fieldNames())
        d.update(r)
        full.append(tuple(d[c] for c in SILVER_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def label_dims(spark, silver):
    return {dim: dimensions.rebuild_dimension(dimensions.members(silver, label, name), name, key)
            for dim, label, name, key in dimensions.LABEL_DIMENSIONS}


def test_fact_keeps_misses_with_null_keys(spark):
    silver = silver_rows(spark, [
        dict(transaction_key="a", id=1, status="Success", card_type="Nano", city="Qom",
             transaction_date=dt.date(2023, 12, 31), hour=10, minute=5, amount=Decimal("1.00")),
        dict(transaction_key="b", id=2, status="Fail", card_type="", city=None,
             transaction_date=dt.date(2024, 1, 6), hour=None, minute=None, amount=Decimal("-2.00"), is_debt=True),
    ])
    fact = {r["transaction_key"]: r for r in facts.build_fact(silver, label_dims(spark, silver)).collect()}
    assert fact["a"]["date_sk"] is None and fact["a"]["is_weekend"] is None and fact["a"]["time_id"] == 1005
    assert fact["a"]["fees"] == Decimal("0.00")
    assert fact["b"]["date_sk"] == 20240106 and fact["b"]["is_weekend"] is True
    assert fact["b"]["card_id"] is None and fact["b"]["location_id"] is None and fact["b"]["time_id"] is None


def test_duplicated_dimension_name_fails_parity(spark):
    silver = silver_rows(spark, [dict(transaction_key="a", status="Success", card_type="Nano", city="Qom",
                                      amount=Decimal("1.00"))])
    dims = label_dims(spark, silver)
    dims["location"] = dims["location"].unionByName(dims["location"])
    fact = facts.build_fact(silver, dims)
    with pytest.raises(GateError):
        row_parity(silver.count(), fact.count(), ("silver", "fact"))


def test_fact_joins_are_broadcast_and_stay_in_the_jvm(spark):
    silver = silver_rows(spark, [dict(transaction_key="a", status="Success", card_type="Nano", city="Qom",
                                      amount=Decimal("1.00"))])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="txlake-dim-"))
    dims = {name: wh.overwrite(dim, name) for name, dim in label_dims(spark, silver).items()}
    plan = facts.build_fact(silver, dims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_ties_share_a_rank(spark):
    rows = ([("Qom", "Success")] * 5 + [("Karaj", "Fail")] * 5 + [("Tabriz", "Fail")] * 3)
    star = spark.createDataFrame([(c, s, Decimal("1.00")) for c, s in rows], "city_name string, status_label string, amount decimal(18,2)")
    want = {"Qom": (1, 3), "Karaj": (1, 1), "Tabriz": (3, 1)}
    ranked = reports.mart_top_cities(star)
    assert {r["city_name"]: (r["rank_by_volume"], r["rank_by_fail_rate"]) for r in ranked.collect()} == want


def test_ranks_count_larger_values(spark):
    from txlake.operators.ordering import rank_desc
    values = [5, 5, 3, 9, 9, 9, 1, None, 3, 7] * 7
    df = spark.createDataFrame([*enumerate(values)], "i int, v int")
    order = [v or 0 for v in values]
    assert {r["i"]: r["r"] for r in rank_desc(df, "v", "r").collect()} == {i: 1 + sum(w > v for w in order) for i, v in enumerate(order)}


def test_ranks_of_mostly_tied_rows(spark):
    from txlake.operators.ordering import rank_desc
    df = spark.range(0, 100_000, 1, 8).select(F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(-1).alias("v"))
    ranked = rank_desc(df, "v", "r")
    assert ranked.where("v = -1").agg(F.min("r"), F.max("r"), F.count("r")).first() == (5_001, 5_001, 95_000)


def test_discount_lift(spark):
    rows = [("Books", 10, Decimal("80.00")), ("Books", 0, Decimal("100.00")), ("Books", None, Decimal("100.00")),
            ("Toys", 20, Decimal("50.00")), ("Toys", -5, Decimal("999.00"))]
    df = spark.createDataFrame(rows, "category string, discount_in_percent int, final_price decimal(18,2)")
    got = {r["category"]: (r["discounted_aov"], r["non_discounted_aov"], r["lift_percentage"])
           for r in retail.discount_lift(df).collect()}
    assert got["Books"] == (Decimal("80.00"), Decimal("100.00"), Decimal("-20.00"))
    assert got["Toys"] == (Decimal("50.00"), None, None)


def test_shares_round_half_up_exactly(spark):
    rows = [("a", Decimal("262.35")), ("b", Decimal("180621.39"))]
    df = spark.createDataFrame(rows, "category string, final_price decimal(18,2)").withColumn(
        "payment_method", F.lit("UPI")).withColumn("discount_in_percent", F.lit(0))
    got = {r["category"]: r["contribution_percentage"] for r in retail.revenue_contribution(df).collect()}
    assert got == {"a": Decimal("0.15"), "b": Decimal("99.85")}
