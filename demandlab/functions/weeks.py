"""ISO-8601 week arithmetic on ``YYYYWW`` integer columns.

Weeks start on Monday and week 1 is the week holding January 4th, so a year has
52 or 53 weeks.  Every function returns a ``Column`` made of built-in
expressions, so it stays inside whole-stage code generation.  Invalid week
numbers (week 0, or beyond the year's last week such as 201453) give null
instead of silently rolling over into the next year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday used as the origin of the week ordinal.
_EPOCH_MONDAY = "1970-01-05"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def year_of(yw) -> Column:
    """Year part of ``YYYYWW``."""
    return F.floor(_c(yw) / 100).cast("int")


def week_of(yw) -> Column:
    """Week part of ``YYYYWW``."""
    return F.pmod(_c(yw), F.lit(100)).cast("int")


def make_yearweek(year, week) -> Column:
    return (_c(year) * 100 + _c(week)).cast("int")


def _safe_year(year: Column) -> Column:
    return F.when((year >= 1) & (year <= 9998), year)


def weeks_in_year(year) -> Column:
    """52 or 53: the ISO week number of December 28th of ``year``."""
    y = _safe_year(_c(year))
    return F.weekofyear(F.make_date(y, F.lit(12), F.lit(28))).cast("int")


def is_valid_yearweek(yw) -> Column:
    """True when ``yw`` names a real ISO week (null input gives false)."""
    y, w = year_of(yw), week_of(yw)
    return F.coalesce((w >= 1) & (w <= weeks_in_year(y)), F.lit(False))


def week1_monday(year) -> Column:
    """Monday of ISO week 1 of ``year``."""
    jan4 = F.make_date(_safe_year(_c(year)), F.lit(1), F.lit(4))
    # dayofweek: Sunday=1 .. Saturday=7, so (dow + 5) % 7 is days since Monday.
    return F.date_sub(jan4, F.pmod(F.dayofweek(jan4) + 5, F.lit(7)).cast("int"))


def monday_of(yw) -> Column:
    """Monday of ISO week ``yw`` as a date; null for an invalid week."""
    y, w = year_of(yw), week_of(yw)
    return F.when(
        is_valid_yearweek(yw), F.date_add(week1_monday(y), ((w - 1) * 7).cast("int"))
    )


def yearweek_of_date(d) -> Column:
    """ISO ``YYYYWW`` of a date: the ISO year is the year of that week's Thursday."""
    d = _c(d)
    thursday = F.date_add(d, (3 - F.pmod(F.dayofweek(d) + 5, F.lit(7))).cast("int"))
    return make_yearweek(F.year(thursday), F.weekofyear(d))


def week_index(yw) -> Column:
    """Consecutive week ordinal (weeks since 1970-01-05); null for invalid weeks.

    Ordinals turn week arithmetic into integer arithmetic: compute the ordinal
    once, add or compare integers, and convert back with
    :func:`yearweek_of_index` only at the end.
    """
    return F.floor(F.datediff(monday_of(yw), F.lit(_EPOCH_MONDAY).cast("date")) / 7).cast("int")


def yearweek_of_index(idx) -> Column:
    """Inverse of :func:`week_index`."""
    return yearweek_of_date(F.date_add(F.lit(_EPOCH_MONDAY).cast("date"), (_c(idx) * 7).cast("int")))


def add_weeks(yw, n) -> Column:
    """ISO week ``n`` weeks after ``yw`` (before it for negative ``n``); null if invalid."""
    n = F.lit(n) if isinstance(n, int) else _c(n)
    return yearweek_of_index(week_index(yw) + n)


def index_range(lo_idx, hi_idx) -> Column:
    """Array of week ordinals from ``lo_idx`` to ``hi_idx``; empty when lo > hi."""
    lo, hi = _c(lo_idx), _c(hi_idx)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
