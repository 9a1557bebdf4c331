"""Content keys and numeric helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "||"


def content_key(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 of the values as text joined by ``||``; NULL values are left out.

    Integers print in plain decimal, dates as yyyy-MM-dd and decimals with their
    full scale, so equal content always gives the same key on any executor.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast(T.StringType()) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *texts), 256)


def name_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of a name's UTF-8 bytes."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places; NULL for a zero denominator.

    Works in decimals, never doubles. Callers size the operands so that Spark's
    decimal division keeps at least 12 fractional digits before the final rounding.
    """
    q = F.try_divide(numerator, denominator)
    return F.round(q, scale).cast(T.DecimalType(precision, scale))


_COUNT = T.DecimalType(19, 0)


def _hundred() -> Column:
    return F.lit(100).cast(T.DecimalType(3, 0))


def percent(count: Column, total: Column, scale: int = 2) -> Column:
    """``count * 100 / total`` for row counts, rounded half up, as decimal(10, scale)."""
    return ratio(count.cast(_COUNT) * _hundred(), total.cast(_COUNT), scale, 10)


def share(part: Column, total: Column, scale: int = 2) -> Column:
    """``part * 100 / total`` for money amounts, rounded half up, as decimal(10, scale)."""
    money = T.DecimalType(22, 2)
    return ratio(part.cast(money) * _hundred(), total.cast(money), scale, 10)


def mean(total: Column, count: Column, scale: int, precision: int = 22) -> Column:
    """Exact mean of a money sum over a row count, rounded half up to ``scale``."""
    return ratio(total.cast(T.DecimalType(24, 2)), count.cast(_COUNT), scale, precision)
