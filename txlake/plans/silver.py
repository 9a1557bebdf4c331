"""Silver job: clean, validate and key the four feeds into one table plus a reject table.

Two variants. The strict build fails before writing anything when a content
key repeats among clean rows. The collapsing build keeps one row per key.
Both write silver and rejects as whole replacements and store their
reconciliation reports beside them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txlake.config import AMOUNT_CEILING, FEEDS, SETTLED_FEEDS, FeedSpec
from txlake.operators.conform import collapsed_clean, conform_silver, to_reject_shape
from txlake.operators.validation import GateError, key_cardinality, reason_counts
from txlake.plans.concurrent import run_together
from txlake.plans.feeds import flag_frames, run_clock
from txlake.sources.feeds import read_feeds
from txlake.sources.tables import Warehouse

SILVER_TABLE = "slv_transactions"
REJECT_TABLE = "slv_transactions_rejected"

TOTAL = "TOTAL"
RECONCILIATION = "source_system string, bronze_rows bigint, clean_rows bigint, rejected_rows bigint, silver_rows bigint"


@dataclass
class SilverBuild:
    """The stored silver and reject tables with the stored reports of the build.

    ``reconciliation`` has, per source and in total, ``bronze_rows``, ``clean_rows``, ``rejected_rows`` and
    ``silver_rows`` (clean rows left after collapsing); ``reasons`` the rejected rows per reason. The strict build
    also stores ``cardinality``: rows, distinct ids and distinct keys per source.
    """

    silver: DataFrame
    rejects: DataFrame
    reconciliation: DataFrame
    reasons: DataFrame
    cardinality: DataFrame | None = None

    def collapsed_rows(self) -> int:
        """Clean rows that collapsed into another row with the same key (0 for the strict build)."""
        total = self.reconciliation.filter(F.col("source_system") == TOTAL).first()
        return total["clean_rows"] - total["silver_rows"]


class CleanCount:
    """Counts the clean rows of each source while ``flagged`` is being written, at no further pass over the rows."""

    def __init__(self, flagged: DataFrame, sources: list[str]):
        self.flagged = flagged
        self.sources = sources
        self.seen = Observation()
        self.rows = flagged.observe(self.seen, *[
            F.count_if((F.col("source_system") == s) & F.col("reject_reason").isNull()).alias(s) for s in sources])

    def by_source(self, expected: dict[str, int]) -> dict[str, int]:
        """The counts. Work repeated after a lost executor is counted twice, so unexpected counts are taken again, exactly."""
        seen = self.seen.get
        if seen == expected:
            return seen
        again = self.flagged.where("reject_reason is null").groupBy("source_system").count().collect()
        return dict.fromkeys(self.sources, 0) | {r["source_system"]: r["count"] for r in again}


def count_by_source(rows: DataFrame, sources: list[str]) -> dict[str, int]:
    return dict.fromkeys(sources, 0) | {r["source_system"]: r["count"] for r in rows.groupBy("source_system").count().collect()}


def reconcile(frames: dict[str, DataFrame], clean: CleanCount, rejects: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Bronze, clean and rejected rows per source; raises ``GateError`` unless the last two add up to the first."""
    named = [df.select(F.lit(source).alias("source_system")) for source, df in frames.items()]
    bronze = count_by_source(reduce(DataFrame.unionByName, named), clean.sources)
    rejected = count_by_source(rejects, clean.sources)
    cleaned = clean.by_source({s: bronze[s] - rejected[s] for s in clean.sources})
    wrong = [f"{s}: {bronze[s]} rows came in, {cleaned[s]} are clean and {rejected[s]} rejected"
             for s in clean.sources if bronze[s] != cleaned[s] + rejected[s]]
    if wrong:
        raise GateError("; ".join(wrong))
    return {s: (bronze[s], cleaned[s], rejected[s]) for s in clean.sources}


def silver_from(frames: dict[str, DataFrame], wh: Warehouse, collapse: bool, clock: dt.datetime | None = None,
                ceiling: Decimal = AMOUNT_CEILING, feeds: tuple[FeedSpec, ...] = FEEDS) -> SilverBuild:
    """Write silver and rejects of the given feeds; the strict variant raises ``GateError`` first on a repeated key.

    The two writes are submitted together and each derives the feeds in its
    own scan stage (nothing is cached). Clean rows are counted during the write
    and must, with the stored rejects, add up to the rows of the feeds.
    """
    sources = [f.source_system for f in feeds]
    flagged = flag_frames(frames, clock or run_clock(), ceiling, feeds)
    if not collapse:
        keys = flagged.filter(F.col("reject_reason").isNull()).groupBy("transaction_key").count()
        repeated = keys.filter(F.col("count") > 1).count()
        if repeated:
            raise GateError(f"{repeated} transaction_key values repeat among clean rows; nothing was written")
    clean = CleanCount(flagged, sources)
    kept = collapsed_clean(clean.rows) if collapse else conform_silver(clean.rows.filter(F.col("reject_reason").isNull()))
    rejected = to_reject_shape(flagged.filter(F.col("reject_reason").isNotNull()))
    stored = run_together({"silver": lambda: wh.overwrite(kept, SILVER_TABLE),
                           "rejects": lambda: wh.overwrite(rejected, REJECT_TABLE)})
    silver, rejects = stored["silver"], stored["rejects"]
    counts = reconcile(frames, clean, rejects)
    left = count_by_source(silver, sources)
    rows = [(s, *counts[s], left[s]) for s in sources]
    rows.append((TOTAL, *[sum(r[i] for r in rows) for i in range(1, 5)]))
    spark = silver.sparkSession
    reports = {"reconciliation": spark.createDataFrame(rows, RECONCILIATION).coalesce(1), "reasons": reason_counts(rejects)}
    if not collapse:
        reports["cardinality"] = key_cardinality(silver)
    return SilverBuild(silver, rejects, **run_together({
        name: (lambda n=name, r=report: wh.overwrite(r, f"{SILVER_TABLE}_{n}")) for name, report in reports.items()}))


def build_silver(spark: SparkSession, tables_dir: str, wh: Warehouse, collapse: bool,
                 clock: dt.datetime | None = None, ceiling: Decimal = AMOUNT_CEILING,
                 feeds: tuple[FeedSpec, ...] = FEEDS) -> SilverBuild:
    """``silver_from`` over the feed tables of a folder."""
    return silver_from(read_feeds(spark, tables_dir, feeds), wh, collapse, clock, ceiling, feeds)


def silver_unify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict unified silver of the settled exports; fails when a content key repeats among clean rows."""
    return build_silver(spark, tables_dir, Warehouse.for_run(spark, "silver"), collapse=False, feeds=SETTLED_FEEDS).silver


def silver_unify_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified silver with repeated content collapsed to one row per key."""
    return build_silver(spark, tables_dir, Warehouse.for_run(spark, "silver"), collapse=True).silver


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table: every failing feed row with its first reason. Fails if rejected and clean rows are not all rows."""
    frames = read_feeds(spark, tables_dir)
    clean = CleanCount(flag_frames(frames), list(frames))
    rejects = Warehouse.for_run(spark, "rejects").overwrite(
        to_reject_shape(clean.rows.filter(F.col("reject_reason").isNotNull())), REJECT_TABLE)
    reconcile(frames, clean, rejects)
    return rejects
