"""Presets for the card-transaction feeds and the retail table.

Everything a job needs to know about its inputs lives here as plain data:
the four feeds with their declared schemas and time formats, the label
cleaning maps, the validation thresholds and the calendar range. Jobs take
these as defaults and accept other values as arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Declared bronze schemas. Columns bind by name and nothing is inferred.
MAIN_FEED_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXTRA_FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("field", T.IntegerType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("balance_before", T.IntegerType()),
    T.StructField("is_weekend", T.StringType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SMALL_FEED_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])


@dataclass(frozen=True)
class FeedSpec:
    """One raw transaction export.

    ``renames`` maps a feed column onto a silver column it feeds, for
    exports that use their own names (the extra feed calls its fee ``field``).
    It is empty by default, so such a column stays out of silver.
    """

    source_system: str
    table: str
    time_format: str
    schema: T.StructType
    renames: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def has(self, column: str) -> bool:
        return column in self.columns

    def silver_source(self, silver_column: str) -> str | None:
        """Feed column that fills ``silver_column``, or None."""
        for src, dst in self.renames:
            if dst == silver_column:
                return src
        return silver_column if silver_column in self.columns else None


# The four exports: source name, table, and the time format each sender uses.
FEEDS: tuple[FeedSpec, ...] = (
    FeedSpec("trx_10k", "brz_txn_main", "yyyy-MM-dd HH:mm:ss", MAIN_FEED_SCHEMA),
    FeedSpec("trx_99", "brz_txn_minute_first", "HH:mm yyyy-MM-dd", MAIN_FEED_SCHEMA),
    FeedSpec("trx_extra_10k", "brz_txn_extra", "yyyy-MM-dd HH:mm:ss", EXTRA_FEED_SCHEMA),
    FeedSpec("trx_small", "brz_txn_small", "HH:mm yyyy-MM-dd", SMALL_FEED_SCHEMA),
)

# Exports of the same systems after settlement: no repeats, and a ledger number as bigint id.
SETTLED_FEEDS = tuple(
    replace(f, table=f.table.replace("brz_txn_", "settled_txn_"),
            schema=T.StructType([T.StructField("id", T.LongType()) if c.name == "id" else c for c in f.schema.fields]))
    for f in FEEDS)

FEEDS_BY_SOURCE = {f.source_system: f for f in FEEDS}

# Cleaning maps: lower-cased, trimmed spelling -> canonical label.
STATUS_LABELS = {
    "failed": "Fail",
    "fail": "Fail",
    "succeed": "Success",
    "success": "Success",
    "pending": "Pending",
    "processing": "Processing",
}

CARD_TYPE_LABELS = {
    "mastercard": "Master Card",
    "mastcard": "Master Card",
    "master-card": "Master Card",
    "master card": "Master Card",
    "vsa": "Visa Card",
    "visa": "Visa Card",
    "visa card": "Visa Card",
    "discover": "Discover",
    "nano": "Nano",
}

CITY_LABELS = {
    "thr": "Tehran",
    "tehr@n": "Tehran",
    "thran": "Tehran",
    "tehranan": "Tehran",
    "tehran": "Tehran",
}

# Older cleaning: exact title-cased spelling -> label, applied after title-casing.
TITLED_CARD_TYPE_LABELS = {
    "Mastercard": "Master Card",
    "Mastcard": "Master Card",
    "Master-card": "Master Card",
    "Vsa": "Visa Card",
    "Visa": "Visa Card",
}

TITLED_CITY_LABELS = {
    "Thr": "Tehran",
    "Tehr@n": "Tehran",
    "Thran": "Tehran",
    "Tehranan": "Tehran",
}

# Older cleaning of the small feed: literal replacements applied in order.
SMALL_FEED_CARD_REPLACEMENTS = (("Vsa", "Visa"), ("MasterCard", "Master Card"))
SMALL_FEED_CITY_REPLACEMENTS = (("TEHRAN", "Tehran"), ("THR", "Tehran"))

# Known cities: cleaned names outside this list are listed for a person to look at.
KNOWN_CITIES = ("Tehran", "Isfahan", "Tabriz", "Shiraz", "Karaj", "Ahvaz", "Qom", "Mashhad", "Nan")

# Largest plausible absolute amount; larger ones are quarantined.
AMOUNT_CEILING = Decimal("5000000.00")

# Outcome groups used by the marts.
SUCCESS_LABELS = ("Success",)
FAIL_LABELS = ("Fail", "Failed")
IN_PROGRESS_LABELS = ("Processing", "Pending")

# Calendar covered by dim_date, and the days counted as weekend (dayofweek: 1 = Sunday, 7 = Saturday).
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
WEEKEND_DAYS = (1, 7)

# Retail purchase dates: accepted text shapes and how to read each.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
PURCHASE_DATE_RULES = ((ISO_DATE_SHAPE, "yyyy-MM-dd"), (DMY_DATE_SHAPE, "dd-MM-yyyy"))

# Retail discount buckets: upper bound (inclusive) -> label; NULL and 0 are "No discount".
NO_DISCOUNT = "No discount"
DISCOUNT_BUCKETS = ((10, "Low discount"), (25, "Medium discount"))
TOP_DISCOUNT_BUCKET = "High discount"
