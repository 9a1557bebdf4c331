"""Effects of discounts on monthly sales, compared with a plain regression on one column for each product and month."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from txlake.operators.retail import RETAIL_COLUMNS, discount_effects
from txlake.plans.retail import retail_rows
from txlake.sources.tables import Warehouse

TYPES = "user_id string, product_id string, category string, price double, discount_in_percent int, final_price double, payment_method string, purchase_date date"
LABELS = ["Low discount", "Medium discount", "High discount"]


def label_of(percent):
    return None if not percent else LABELS[(percent > 10) + (percent > 25)]


def plain_regression(rows):
    """``effect, std_error`` by bucket, from the full design matrix."""
    cells = {}
    for product, percent, day in rows:
        if day is not None:
            cells.setdefault((product, day.year, day.month), []).append(label_of(percent))
    products, months = sorted({c[0] for c in cells}, key=str), sorted({c[1:] for c in cells})
    design = np.zeros((len(cells), 3 + len(products) + len(months)))
    for i, (cell, labels) in enumerate(cells.items()):
        design[i, :3] = [labels.count(label) / len(labels) for label in LABELS]
        design[i, 3 + products.index(cell[0])] = design[i, 3 + len(products) + months.index(cell[1:])] = 1
    sold = np.array([len(labels) for labels in cells.values()], dtype=float)
    inverse = np.linalg.pinv(design.T @ design, rcond=1e-11, hermitian=True)
    fitted = inverse @ design.T @ sold
    freedom = len(cells) - len(products) - len(months) - 2
    known = np.abs(inverse @ (design.T @ design) - np.eye(len(inverse)))[:3].max(axis=1) < 1e-6
    error = np.sqrt(((sold - design @ fitted) ** 2).sum() / freedom * np.diag(inverse)[:3]) if freedom > 0 else [None] * 3
    return {label: (fitted[i], error[i]) if known[i] else (None, None) for i, label in enumerate(LABELS)}


def effects(spark, rows):
    table = spark.createDataFrame([("u", p, "c", 1.0, d, 1.0, "card", day) for p, d, day in rows], TYPES)
    return measured(discount_effects(table, Warehouse.for_run(spark, "panel-test")))


def measured(result):
    return {r["discount_ranges"]: (r["effect"], r["std_error"]) for r in result.collect()}


def assert_close(got, want):
    assert list(got) == LABELS
    for label in LABELS:
        for a, b in zip(got[label], want[label], strict=True):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-6, abs=1e-7), (label, got, want)


def sales(seed, products, percents):
    """Random sales, made up for the test; some products sell more, and more so with a discount."""
    rng = random.Random(seed)
    out = []
    for _ in range(600):
        product, percent = rng.choice(products), rng.choice(percents)
        out += [(product, percent, dt.date(2023, rng.randint(1, 9), rng.randint(1, 28)))] * (1 + (percent or 0) // 20)
    return out


@pytest.mark.parametrize("percents", [[None, 0, 5, 10, 20, 40], [0, 5, 20], [30]])
def test_effects_match_a_plain_regression(spark, percents):
    rows = [*sales(len(percents), ["a", "b", "c", "dd", "e", None, "f", "a "] * 2 + ["a"] * 9, percents), ("a", 5, None)]
    assert_close(effects(spark, rows), plain_regression(rows))


def test_unconnected_products_and_single_cells(spark):
    day = dt.date(2023, 5, 1)
    nothing = dict.fromkeys(LABELS, (None, None))
    assert effects(spark, []) == nothing
    assert effects(spark, [("a", 5, day), ("b", 20, day.replace(month=6))]) == nothing
    # As many unknowns as cells: the effect is determined, its error is not.
    rows = [("a", 0, day), ("a", 5, day.replace(month=6)), ("a", 5, day.replace(month=6)), ("b", 0, day), ("b", 0, day.replace(month=6))]
    assert_close(effects(spark, rows), {**nothing, "Low discount": (1.0, None)})


def test_effects_on_the_given_tables(spark, scale_dir):
    rows = retail_rows(spark, scale_dir)
    assert rows.columns == RETAIL_COLUMNS
    want = plain_regression([tuple(r) for r in rows.select("product_id", "discount_in_percent", "purchase_date").collect()])
    assert_close(measured(discount_effects(rows, Warehouse.for_run(spark, "panel-test"))), want)
