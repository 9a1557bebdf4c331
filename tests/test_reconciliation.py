"""Reports that must hold in corner cases: empty feeds, single rounding, exports without repeats."""

from __future__ import annotations

from decimal import Decimal

from txlake.operators.retail import discount_lift
from txlake.operators.validation import reconcile_sources
from txlake.plans.silver import silver_unify


def test_a_feed_without_rows_keeps_its_line(spark):
    flagged = spark.createDataFrame([("a", None), ("a", "missing_id")], "source_system string, reject_reason string")
    got = {r[0]: tuple(r[1:]) for r in reconcile_sources(flagged, ["a", "b"]).collect()}
    assert got == {"a": (2, 1, 1), "b": (0, 0, 0), "TOTAL": (2, 1, 1)}


def test_lift_is_rounded_once(spark):
    rows = spark.createDataFrame(
        [("x", Decimal("33705.23"), 10), ("x", Decimal("30001.54"), 0), ("y", Decimal("1.00"), 5), ("z", Decimal("1.00"), 50), ("z", Decimal("3.00"), None)],
        "category string, final_price decimal(18,2), discount_in_percent int")
    got = {r["category"]: r["lift_percentage"] for r in discount_lift(rows).collect()}
    assert got == {"x": Decimal("12.34"), "y": None, "z": Decimal("-66.67")}


def test_strict_silver_of_settled_exports(spark, scale_dir):
    silver = silver_unify(spark, scale_dir)
    assert silver.count() == silver.select("transaction_key").distinct().count() > 0
    assert silver.where("id IS NULL").count() == 0
