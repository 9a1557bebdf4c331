"""The transaction fact: silver's grain with dimension keys looked up.

Calendar and clock keys are computed from the row itself (the calendar is
generated from the same parameters), so only the three label dimensions
are joined. Spark broadcasts those whose stored size in bytes allows it and
shuffles for others, where adaptive execution splits a hot label (one city
can hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import MONEY
from txlake.operators.dimensions import LABEL_DIMENSIONS, calendar_weekend, date_key

FACT_COLUMNS = ["transaction_key", "source_system", "source_id", "date_sk", "time_id", "card_id", "location_id",
                "status_id", "amount", "fees", "discount", "balance_before", "is_debt", "is_weekend",
                "_source_file", "ingested_at"]


def lookup_label_keys(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Left-join silver to the card, location and status dimensions; a miss keeps the row with a NULL key."""
    out = silver
    for dim, label, name, key in LABEL_DIMENSIONS:
        d = dims[dim].select(F.col(name).alias(f"_{dim}_name"), F.col(key).cast("int").alias(key))
        out = out.join(d, F.trim(out[label]) == d[f"_{dim}_name"], "left").drop(f"_{dim}_name")
    return out


def clock_key(hour, minute):
    return F.when(hour.isNotNull() & minute.isNotNull(), hour * 100 + minute)


def build_fact(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per silver row: five keys, measures with 0.00 for missing optional money, calendar weekend flag."""
    zero = F.lit(0).cast(MONEY)
    keyed = lookup_label_keys(silver, dims)
    return keyed.select(
        "transaction_key", "source_system", F.col("id").alias("source_id"),
        date_key(F.col("transaction_date")).alias("date_sk"),
        clock_key(F.col("hour"), F.col("minute")).alias("time_id"),
        "card_id", "location_id", "status_id", "amount",
        F.coalesce("fees", zero).alias("fees"),
        F.coalesce("discount", zero).alias("discount"),
        F.coalesce("balance_before", zero).alias("balance_before"),
        "is_debt",
        calendar_weekend(F.col("transaction_date")).alias("is_weekend"),
        "_source_file", "ingested_at",
    )


def build_fact_with_surrogate(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Older fact: the same lookups, a generated unique 64-bit row id, and the source's own weekend flag."""
    keyed = lookup_label_keys(silver, dims)
    return keyed.select(
        F.monotonically_increasing_id().alias("transaction_sk"),
        "transaction_key", F.col("id").alias("transaction_id"),
        date_key(F.col("transaction_date")).alias("date_sk"),
        clock_key(F.col("hour"), F.col("minute")).alias("time_id"),
        "card_id", "location_id", "status_id", "amount", "is_debt",
        F.col("is_weekend").cast(T.BooleanType()).alias("is_weekend"),
    )
