"""Effects in a panel of units over months, with a level of its own for every unit and every month.

Units can be any number; their levels are taken out in Spark by subtracting each
unit's means. What reaches the driver has the size of the calendar: sums by
month, and how far the units of two months overlap.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.sources.tables import Warehouse

#: Variation that is smaller than this part of the whole is rounding.
ROUNDING = 1e-11


def solve_effects(overlap: np.ndarray, by_month: np.ndarray, products: np.ndarray, scale: np.ndarray,
                  freedom: int) -> list[tuple[float | None, float | None]]:
    """Effect and standard error of each factor; None where the data leave it undetermined.

    All values are within units. ``overlap`` is the products of the months'
    indicators, ``by_month`` the sums of the factors and the outcome (last) by
    month, ``products`` the sums of their products, and ``scale`` the root of
    each column's sum of squares before any level was taken out.
    """
    scale = np.where(scale > 0, scale, 1.0)
    sums = by_month / scale
    left = products / np.outer(scale, scale) - sums.T @ np.linalg.pinv(overlap, rcond=ROUNDING, hermitian=True) @ sums
    values, vectors = np.linalg.eigh(left[:-1, :-1])
    varies = values > ROUNDING
    inverse = (vectors[:, varies] / values[varies]) @ vectors[:, varies].T
    effects = inverse @ left[:-1, -1]
    unexplained = left[-1, -1] - effects @ left[:-1, -1]
    variance = max(unexplained, 0.0) / freedom if unexplained > ROUNDING * left[-1, -1] and freedom > 0 else 0.0
    determined = np.abs(vectors[:, ~varies]).max(axis=1, initial=0.0) < 1e-6
    unit = scale[-1] / scale[:-1]
    return [(float(effects[i] * unit[i]), float(np.sqrt(variance * inverse[i, i]) * unit[i]) if freedom > 0 else None)
            if determined[i] else (None, None) for i in range(len(effects))]


def effects_within_units(cells: DataFrame, unit: str, month: str, factors: list[str], outcome: str,
                         store: Warehouse) -> list[tuple[float | None, float | None]]:
    """Least-squares effect of each factor on the outcome, and its standard error, over ``cells``.

    ``cells`` has one row for each unit and month that occur together; all count
    alike. Months are whole numbers. A NULL unit is a unit. Without cells nothing is determined.
    """
    columns = [*factors, outcome]
    of_unit = Window.partitionBy(unit)
    within = store.overwrite(cells.select(
        F.col(month).alias("month"), F.collect_list(month).over(of_unit).alias("months"),
        *[F.col(c).cast("double").alias(f"raw_{i}") for i, c in enumerate(columns)],
        *[(F.col(c) - F.avg(c).over(of_unit)).alias(f"x_{i}") for i, c in enumerate(columns)]), "within_units")
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    months = within.groupBy("month").agg(
        F.count(F.lit(1)).alias("cells"), *[F.sum(f"x_{i}").alias(f"sum_{i}") for i in range(len(columns))],
        *[F.sum(F.col(f"raw_{i}") ** 2).alias(f"square_{i}") for i in range(len(columns))],
        *[F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"product_{i}_{j}") for i, j in pairs]).orderBy("month").toPandas()
    if months.empty:
        return [(None, None)] * len(factors)
    # One row for each month of a unit's months, summed before the shuffle: no more rows leave a task than the calendar has pairs.
    shared = within.select("month", F.explode("months").alias("other"), (1 / F.size("months")).alias("part")).groupBy("month", "other").agg(
        F.sum("part").alias("part")).toPandas()
    overlap = np.diag(months["cells"].to_numpy(dtype=float))
    month_of, other, part = (shared[c].to_numpy() for c in ("month", "other", "part"))
    overlap[np.searchsorted(months["month"], month_of), np.searchsorted(months["month"], other)] -= part
    units = round(part[month_of == other].sum())
    products = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        products[i, j] = products[j, i] = months[f"product_{i}_{j}"].sum()
    freedom = int(months["cells"].sum()) - units - len(months) + 1 - len(factors)
    return solve_effects(overlap, months[[f"sum_{i}" for i in range(len(columns))]].to_numpy(), products,
                         np.sqrt(months[[f"square_{i}" for i in range(len(columns))]].sum().to_numpy()), freedom)
