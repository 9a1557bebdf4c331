"""Column expressions that clean free-text labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Maps become ``CASE WHEN key IN (...)`` chains, which
Catalyst turns into hash-set lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """First letter of each space-separated word upper-case, the rest lower-case."""
    return F.initcap(_col(c))


def map_values(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """``mapping[key]`` where present, else ``default``. NULL keys give ``default``."""
    by_label: dict[str, list[str]] = {}
    for variant, label in mapping.items():
        by_label.setdefault(label, []).append(variant)
    expr = None
    for label, variants in by_label.items():
        cond = key.isin(*variants)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return default if expr is None else expr.otherwise(default)


def lookup_label(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Clean a label: look up ``lower(trim(c))``; unmapped values are trimmed and title-cased.

    NULL stays NULL; text without letter case passes unchanged.
    """
    trimmed = F.trim(_col(c))
    return map_values(F.lower(trimmed), mapping, title_case(trimmed))


def titlecase_then_lookup(c: Column | str, mapping: Mapping[str, str], trim: bool) -> Column:
    """Older rule: title-case (optionally trimming first), then replace exact title-cased variants."""
    base = F.trim(_col(c)) if trim else _col(c)
    titled = title_case(base)
    return map_values(titled, mapping, titled)


def replace_chain(c: Column | str, rules: Iterable[tuple[str, str]], regex: bool = False) -> Column:
    """Apply replacements in order; each rule sees the previous rule's output.

    Rules are literal substrings by default, or Java regular expressions when ``regex``.
    """
    out = _col(c)
    for pattern, replacement in rules:
        if regex:
            out = F.regexp_replace(out, pattern, replacement)
        else:
            out = F.replace(out, F.lit(pattern), F.lit(replacement))
    return out
