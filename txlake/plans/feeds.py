"""The four feeds as one derived, validated DataFrame.

Every job that starts from the raw exports goes through here: each feed is
scanned with its declared schema, derived in the scan's
own stage, and the four results are unioned by name. Nothing shuffles
until a job groups or deduplicates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import AMOUNT_CEILING, FEEDS, FeedSpec
from txlake.operators.cleaning import derive, stage_feed
from txlake.operators.conform import collapsed_clean, conform_silver
from txlake.operators.validation import flag_rejects, reject_rules
from txlake.sources.feeds import read_feeds


def run_clock() -> dt.datetime:
    """The load time of a run, taken once on the driver and shared by all its rows."""
    return dt.datetime.now(dt.timezone.utc)


def raw_union(spark: SparkSession, tables_dir: str, columns: list[str],
              feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """The given raw columns of every feed, plus ``source_system``; column pruning reaches each scan."""
    frames = read_feeds(spark, tables_dir, feeds)
    parts = [frames[f.source_system].select(F.lit(f.source_system).alias("source_system"), *columns) for f in feeds]
    return reduce(DataFrame.unionByName, parts)


def derive_frames(frames: dict[str, DataFrame], clock: dt.datetime | None = None,
                  feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """The rows of the given feeds, by source name, cleaned, parsed and keyed."""
    staged = reduce(DataFrame.unionByName, [stage_feed(frames[f.source_system], f) for f in feeds])
    return derive(staged, feeds, clock or run_clock())


def flag_frames(frames: dict[str, DataFrame], clock: dt.datetime | None = None, ceiling: Decimal = AMOUNT_CEILING,
                feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """``derive_frames`` with ``reject_reason`` (NULL for a clean row)."""
    return flag_rejects(derive_frames(frames, clock, feeds), reject_rules(ceiling))


def derived_rows(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
                 feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Every feed row cleaned, parsed and keyed (``DERIVED_COLUMNS``), repeats kept."""
    return derive_frames(read_feeds(spark, tables_dir, feeds), clock, feeds)


def flagged_rows(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
                 ceiling: Decimal = AMOUNT_CEILING, feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Derived rows with ``reject_reason`` (NULL for a clean row)."""
    return flag_frames(read_feeds(spark, tables_dir, feeds), clock, ceiling, feeds)


def clean_rows(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
               ceiling: Decimal = AMOUNT_CEILING, feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Rows that pass validation, in the 18 silver columns; repeats kept."""
    flagged = flagged_rows(spark, tables_dir, clock, ceiling, feeds)
    return conform_silver(flagged.filter(F.col("reject_reason").isNull()))


def collapsed_silver(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None,
                     ceiling: Decimal = AMOUNT_CEILING, feeds: tuple[FeedSpec, ...] = FEEDS,
                     city: str | None = None) -> DataFrame:
    """Clean rows, one per ``transaction_key`` (copies share every keyed column; the first file's copy survives).

    One hash shuffle on the key, after a map-side limit of one row per key;
    SHA-256 keys spread evenly over partitions. With ``city``, only its rows are
    shuffled: copies share their labels.
    """
    flagged = flagged_rows(spark, tables_dir, clock, ceiling, feeds)
    return collapsed_clean(flagged if city is None else flagged.where(F.col("city") == city))
