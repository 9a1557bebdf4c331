"""Column expressions that turn raw export text into typed values.

Every parser returns NULL instead of failing on a bad value, so a bad row can
be quarantined with a reason rather than stopping the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.config import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str, money: T.DecimalType = MONEY) -> Column:
    """Exact money from text: optional sign, digits (any script), one point, optional exponent.

    Surrounding white space is ignored; rounding is half away from zero; values
    that do not fit the decimal type, and any other text, give NULL.
    """
    return _col(c).try_cast(money)


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text of an optional sign and ASCII digits; NULL otherwise."""
    return _col(c).try_cast(T.IntegerType())


# Numbers as the older validation saw them: ASCII digits only.
ASCII_NUMBER_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def is_ascii_number(c: Column | str) -> Column:
    return _col(c).rlike(ASCII_NUMBER_SHAPE)


_TRUE_TEXT = ("true", "t", "yes", "y", "1")
_FALSE_TEXT = ("false", "f", "no", "n", "0")


def parse_bool(c: Column | str) -> Column:
    """Boolean from flag text, case and surrounding spaces ignored; anything else is NULL."""
    key = F.lower(F.trim(_col(c)))
    return F.when(key.isin(*_TRUE_TEXT), F.lit(True)).when(key.isin(*_FALSE_TEXT), F.lit(False))


# Datetime pattern letters understood by ``parse_wall_clock``, with their fixed widths.
_CLOCK_FIELDS = {"yyyy": ("year", 4), "MM": ("month", 2), "dd": ("day", 2),
                 "HH": ("hour", 2), "mm": ("minute", 2), "ss": ("second", 2)}


def clock_pattern(fmt: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Anchored regex for a datetime pattern, and each field's (1-based start, width) in matching text."""
    regex, fields, i, pos = [], {}, 0, 1
    while i < len(fmt):
        for token, (name, width) in _CLOCK_FIELDS.items():
            if fmt.startswith(token, i):
                regex.append(f"[0-9]{{{width}}}")
                fields[name] = (pos, width)
                i += len(token)
                pos += width
                break
        else:
            ch = fmt[i]
            if ch.isalpha():
                raise ValueError(f"unsupported pattern letter {ch!r} in {fmt!r}")
            regex.append(re.escape(ch))
            i += 1
            pos += 1
    for name in ("year", "month", "day"):
        if name not in fields:
            raise ValueError(f"pattern {fmt!r} has no {name}")
    return "^" + "".join(regex) + r"\z", fields


def parse_wall_clock(c: Column | str, fmt: str) -> Column:
    """Local wall-clock timestamp (``timestamp_ntz``) from text in exactly ``fmt``.

    The whole text must match with fixed-width fields and name a real date and
    clock time; otherwise NULL. No time zone applies. Missing fields default to
    the start of the day (e.g. no seconds gives second 0). One regex checks the
    shape; the fields are then cut out by position.
    """
    regex, fields = clock_pattern(fmt)
    raw = _col(c)

    def part(name: str) -> Column:
        if name not in fields:
            return F.lit(0)
        start, width = fields[name]
        return F.substring(raw, start, width).try_cast(T.IntegerType())

    hour, minute, second = part("hour"), part("minute"), part("second")
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(part("year"), part("month"), part("day"), hour, minute, second)
    return F.when(raw.rlike(regex) & in_range, ts)


def parse_date_by_shape(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Date chosen by text shape: the first ``(regex, pattern)`` whose regex matches is parsed.

    A shape that matches but names no real day, and text matching no shape, give NULL.
    """
    raw = _col(c)
    expr = None
    for shape, pattern in rules:
        parsed = F.try_to_date(raw, pattern)
        expr = F.when(raw.rlike(shape), parsed) if expr is None else expr.when(raw.rlike(shape), parsed)
    return expr
