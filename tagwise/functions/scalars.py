"""Column expressions shared by the jobs; all are built-in, codegen-friendly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (negative allowed)."""
    return F.timestamp_diff("HOUR", start, end)


def capped(x: Column, cap: int) -> Column:
    """``x`` with NULL read as 0, limited to at most ``cap``."""
    return F.least(F.coalesce(x, F.lit(0)), F.lit(cap))


def clip(x: Column, low: float, high: float) -> Column:
    """Clamp to the closed range [low, high]."""
    return F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), x))


def safe_div(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)


def avg_decimal(x: Column) -> Column:
    """Mean of an integer column as decimal(14,4), rounded half up; NULL when empty."""
    return F.avg(x.cast("decimal(10,0)")).cast("decimal(14,4)")


def key_text(*cols: Column) -> Column:
    """Key columns as one text value, joined by '|', integers in decimal."""
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def trim_blank(x: Column) -> Column:
    """Strip leading and trailing blanks, tabs, carriage returns and line feeds."""
    return F.regexp_replace(x, r"^[ \t\r\n\f\u000b]+|[ \t\r\n\f\u000b]+$", "")


def plain_name(x: Column) -> Column:
    """Lower-cased text without outer white space of any kind, no-break spaces included."""
    return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def rank_key(x: Column, places: int = 9) -> Column:
    """Value rounded for ranking, so that floating noise does not break ties."""
    return F.round(x, places)
