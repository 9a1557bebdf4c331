"""Dimensions of the transaction star.

Calendar and clock dimensions are generated from ``spark.range``. Card,
location and status dimensions hold the distinct cleaned labels of silver,
keyed by dense integers in byte order of the name (``ordering``), so no
single task ever holds a large dimension.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import CALENDAR_END, CALENDAR_START, WEEKEND_DAYS
from txlake.functions.keys import name_hash
from txlake.operators.ordering import number_in_order
from txlake.sources.tables import Warehouse, shared_dir

# The label dimensions: name, silver label column, member column, key column.
LABEL_DIMENSIONS = (
    ("card", "card_type", "card_provider", "card_id"),
    ("location", "city", "city_name", "location_id"),
    ("status", "status", "status_label", "status_id"),
)


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                       weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> DataFrame:
    """One row per day from ``start`` to ``end``: yyyyMMdd key, parts, names, ISO week, weekend flag."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofweek("full_date").isin(*weekend_days).alias("is_weekend"),
    )


def time_of_day(hour: Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise."""
    return (F.when(hour.between(5, 11), "Morning").when(hour.between(12, 16), "Afternoon")
            .when(hour.between(17, 20), "Evening").otherwise("Night"))


def clock_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day: ``time_id = hour*100 + minute`` and the period label."""
    m = spark.range(24 * 60).select((F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int").alias("minute"))
    return m.select((F.col("hour") * 100 + F.col("minute")).alias("time_id"), "hour", "minute",
                    time_of_day(F.col("hour")).alias("time_of_day"))


def date_key(date: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar's key for a date (yyyyMMdd), NULL outside the calendar."""
    return F.when(date.between(F.lit(start), F.lit(end)), F.date_format(date, "yyyyMMdd").cast("int"))


def calendar_weekend(date: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                     weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> Column:
    """The calendar's weekend flag for a date, NULL outside the calendar."""
    return F.when(date.between(F.lit(start), F.lit(end)), F.dayofweek(date).isin(*weekend_days))


def members(silver: DataFrame, label: str, name: str) -> DataFrame:
    """Distinct trimmed labels, without NULL and blank values, as column ``name``."""
    t = F.trim(F.col(label))
    return silver.select(t.alias(name)).filter(F.col(name).isNotNull() & (F.col(name) != "")).distinct()


def all_members(silver: DataFrame) -> DataFrame:
    """Members of the three label dimensions, from one pass: ``dimension``, ``member_name``."""
    args = ", ".join(f"'{dim}', trim(`{label}`)" for dim, label, _, _ in LABEL_DIMENSIONS)
    stacked = silver.select(F.expr(f"stack({len(LABEL_DIMENSIONS)}, {args}) as (dimension, member_name)"))
    return stacked.filter(F.col("member_name").isNotNull() & (F.col("member_name") != "")).distinct()


def rebuild_dimension(names: DataFrame, name_col: str, key_col: str, key_type: str = "int") -> DataFrame:
    """Fresh numbering 1..N of distinct names: (key, name)."""
    numbered = number_in_order(names, name_col, key_col)
    return numbered.select(F.col(key_col).cast(key_type).alias(key_col), name_col)


def new_members(names: DataFrame, existing: DataFrame, name_col: str) -> DataFrame:
    """Names not yet held by the dimension (anti join, exact and case-sensitive)."""
    return names.join(existing.select(name_col), name_col, "left_anti")


def upsert_dimension(wh: Warehouse, table: str, names: DataFrame, name_col: str, key_col: str,
                     key_type: str = "int") -> bool:
    """Append names the stored dimension lacks, keyed after its largest key.

    Existing members keep their keys and nothing is deleted. New members are
    numbered in byte order of their names. Returns whether anything was written;
    a load without new members writes nothing. Assumes a single writer.
    """
    if wh.exists(table):
        existing = wh.read(table)
        fresh = new_members(names, existing, name_col)
        top = existing.agg(F.max(key_col)).first()[0] or 0
        key_type = existing.schema[key_col].dataType.simpleString()
    else:
        fresh, top = names, 0
    # The new rows are computed from the table they are appended to: pin them first.
    shared_dir(wh.spark)
    fresh = fresh.checkpoint()
    if fresh.isEmpty():
        return False
    numbered = number_in_order(fresh, name_col, key_col, top)
    wh.append(numbered.select(F.col(key_col).cast(key_type).alias(key_col), name_col), table)
    return True


def hashed_members(member_rows: DataFrame) -> DataFrame:
    """Stateless keys: SHA-256 of each member name."""
    return member_rows.select("dimension", "member_name", name_hash("member_name").alias("member_hash"))


def dimension_rows(dims: dict[str, DataFrame], key_type: str) -> DataFrame:
    """Label dimensions as one table: ``dimension``, ``member_key``, ``member_name``."""
    parts = [dims[dim].select(F.lit(dim).alias("dimension"), F.col(key).cast(key_type).alias("member_key"),
                              F.col(name).alias("member_name"))
             for dim, _, name, key in LABEL_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)
