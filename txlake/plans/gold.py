"""Gold job: the star schema over collapsed silver.

Silver is written first, which cuts the lineage back to the raw feeds; the
dimensions are built from it and written; the fact is checked against two
gates (row parity with silver, unique keys) before it is written. Missing
foreign keys are reported, never fatal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from txlake.operators.dimensions import (LABEL_DIMENSIONS, calendar_dimension, clock_dimension, dimension_rows,
                                         members, rebuild_dimension, upsert_dimension)
from txlake.operators.facts import build_fact
from txlake.operators.validation import assert_unique, null_key_report, row_parity
from txlake.plans import sqlbase as q
from txlake.plans.concurrent import run_together
from txlake.plans.silver import SILVER_TABLE, build_silver
from txlake.sources.tables import TableDir, Warehouse

DIM_TABLES = {"date": "dim_date", "time": "dim_time", "card": "dim_card", "location": "dim_location",
              "status": "dim_status"}
FACT_TABLE = "fact_transactions"
FOREIGN_KEYS = [("date_sk", "dim_date"), ("time_id", "dim_time"), ("card_id", "dim_card"),
                ("location_id", "dim_location"), ("status_id", "dim_status")]
PRIOR_TABLES = {"card": "prior_dim_card", "location": "prior_dim_location", "status": "prior_dim_status"}


@dataclass
class Star:
    silver: DataFrame
    dims: dict[str, DataFrame]
    fact: DataFrame
    warehouse: Warehouse
    reports: dict[str, DataFrame] = field(default_factory=dict)


def calendar_dim_jobs(spark: SparkSession, wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    return {"date": lambda: wh.overwrite(calendar_dimension(spark), DIM_TABLES["date"]),
            "time": lambda: wh.overwrite(clock_dimension(spark), DIM_TABLES["time"])}


def write_calendar_dims(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    return run_together(calendar_dim_jobs(spark, wh))


def label_dim_jobs(silver: DataFrame, wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Fresh build: members numbered 1..N in byte order, each dimension replaced whole."""
    def job(dim: str, label: str, name: str, key: str) -> Callable[[], DataFrame]:
        return lambda: wh.overwrite(rebuild_dimension(members(silver, label, name), name, key), DIM_TABLES[dim])
    return {dim: job(dim, label, name, key) for dim, label, name, key in LABEL_DIMENSIONS}


def seed_prior_dims(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Copy dimension state left by an earlier load into this run's warehouse, if not there yet."""
    tables = TableDir(spark, tables_dir)
    for dim, _, _, _ in LABEL_DIMENSIONS:
        if not wh.exists(DIM_TABLES[dim]):
            wh.overwrite(tables.read(PRIOR_TABLES[dim]), DIM_TABLES[dim])


def upsert_label_dims(silver: DataFrame, wh: Warehouse) -> dict[str, bool]:
    """Stable keys: append members the stored dimensions lack; returns which dimensions changed."""
    jobs = {dim: (lambda d=dim, lb=label, nm=name, k=key: upsert_dimension(wh, DIM_TABLES[d], members(silver, lb, nm), nm, k))
            for dim, label, name, key in LABEL_DIMENSIONS}
    return run_together(jobs)


def checked_fact(silver: DataFrame, dims: dict[str, DataFrame], wh: Warehouse,
                 silver_keys_unique: bool = False) -> DataFrame:
    """Gate, then write the fact.

    Left joins never drop rows, so equal row counts mean no join fanned out.
    When silver's keys are unique by construction (the collapsing build),
    parity therefore already proves the fact's keys unique, and the shuffle
    of every key is skipped.
    """
    fact = build_fact(silver, dims)
    row_parity(silver.count(), fact.count(), ("silver", "fact"))
    if not silver_keys_unique:
        assert_unique(fact.select("transaction_key"), "transaction_key", "the fact")
    return wh.overwrite(fact, FACT_TABLE)


def stored_label_dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {dim: wh.read(DIM_TABLES[dim]) for dim, _, _, _ in LABEL_DIMENSIONS}


def star_from(silver: DataFrame, wh: Warehouse, keep_keys: bool = False) -> Star:
    """Five dimensions, the checked fact and the reports on them, all written to ``wh``; silver's keys must be unique.

    With ``keep_keys`` the card, location and status dimensions stored in ``wh`` only gain members; otherwise they are
    numbered afresh.
    """
    if keep_keys:
        dims = write_calendar_dims(silver.sparkSession, wh)
        upsert_label_dims(silver, wh)
        dims.update(stored_label_dims(wh))
    else:
        dims = run_together({**calendar_dim_jobs(silver.sparkSession, wh), **label_dim_jobs(silver, wh)})
    fact = checked_fact(silver, dims, wh, silver_keys_unique=True)
    return Star(silver, dims, fact, wh, store_star_reports(fact, wh))


def store_star_reports(fact: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Missing foreign keys and the rows of every table of the star, stored beside it."""
    return run_together({
        "null_keys": lambda: wh.overwrite(null_key_report(fact, FOREIGN_KEYS), f"{FACT_TABLE}_null_keys"),
        "row_counts": lambda: wh.overwrite(wh.row_counts([*DIM_TABLES.values(), FACT_TABLE]).coalesce(1), "star_row_counts")})


def stored_star(wh: Warehouse) -> Star:
    """The star as an earlier job left it."""
    dims = {dim: wh.read(table) for dim, table in DIM_TABLES.items()}
    reports = {"null_keys": wh.read(f"{FACT_TABLE}_null_keys"), "row_counts": wh.read("star_row_counts")}
    return Star(wh.read(SILVER_TABLE), dims, wh.read(FACT_TABLE), wh, reports)


def build_star(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None,
               clock: dt.datetime | None = None, prior_dims: bool = False) -> Star:
    """Silver (collapsed) and the star over it, all written to ``wh``.

    With ``prior_dims`` the card, location and status dimensions start from the
    state an earlier load left and only gain members; otherwise they are rebuilt.
    """
    wh = wh or Warehouse.for_run(spark, "gold")
    silver = build_silver(spark, tables_dir, wh, collapse=True, clock=clock).silver
    if prior_dims:
        seed_prior_dims(spark, tables_dir, wh)
    return star_from(silver, wh, keep_keys=prior_dims)


def gold_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact of a fresh star build."""
    return build_star(spark, tables_dir).fact


def gold_restart_with_prior_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label dimensions after a rerun on top of an earlier load's dimensions (keys never change)."""
    star = build_star(spark, tables_dir, prior_dims=True)
    return dimension_rows(star.dims, "long")


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each foreign key of the fact."""
    return build_star(spark, tables_dir).reports["null_keys"]


def row_count_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows, fact rows, and whether they agree (the build fails when they do not)."""
    star = build_star(spark, tables_dir)
    s, f = star.silver.count(), star.fact.count()
    return spark.createDataFrame([(s, f, s == f)], "silver_rows bigint, fact_rows bigint, parity_ok boolean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FACT_NULL_KEYS_SQL = f"""{q.STAR_CTES}
SELECT 'date_sk' AS foreign_key, 'dim_date' AS dimension, count(CASE WHEN date_sk IS NULL THEN 1 END) AS null_rows FROM fact
UNION ALL SELECT 'time_id', 'dim_time', count(CASE WHEN time_id IS NULL THEN 1 END) FROM fact
UNION ALL SELECT 'card_id', 'dim_card', count(CASE WHEN card_id IS NULL THEN 1 END) FROM fact
UNION ALL SELECT 'location_id', 'dim_location', count(CASE WHEN location_id IS NULL THEN 1 END) FROM fact
UNION ALL SELECT 'status_id', 'dim_status', count(CASE WHEN status_id IS NULL THEN 1 END) FROM fact"""

SILVER_FACT_PARITY_SQL = f"""{q.STAR_CTES}
SELECT (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM silver) = (SELECT count(*) FROM fact) AS parity_ok"""


def _grown(dim: str, key: str, name: str, label: str) -> str:
    prior = f"prior_dim_{dim}"
    return (f"SELECT '{dim}' AS dimension, CAST({key} AS BIGINT) AS member_key, {name} AS member_name FROM {prior} "
            f"UNION ALL SELECT '{dim}', (SELECT max({key}) FROM {prior}) + row_number() OVER (ORDER BY m), m "
            f"FROM ({q.members(label, 'm')}) WHERE m NOT IN (SELECT {name} FROM {prior})")


GROWN_DIMENSIONS_SQL = (f"{q.SILVER_CTES} " + " UNION ALL ".join([
    _grown("card", "card_id", "card_provider", "card_type"),
    _grown("location", "location_id", "city_name", "city"),
    _grown("status", "status_id", "status_label", "status")]))
