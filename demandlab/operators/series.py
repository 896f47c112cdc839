"""Operators on keyed weekly series: bounds, missing weeks, gap filling, pruning.

A series is identified by its key columns (exact strings).  Gap detection never
joins a calendar against the data: rows are ordered per series and each pair of
consecutive observed weeks emits the weeks strictly between them.  The
missing-weeks report first takes distinct (series, week) pairs with a partial
(map-side) aggregate, so a series never has more rows there than the
calendar has weeks; gap filling works on the rows themselves in one pass and
keeps the series partitioning for the windows that follow (callers compress
runs of copies first, see :func:`demandlab.operators.rolling.compress_copies`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.weeks import (
    index_range,
    is_valid_yearweek,
    week_index,
    week_of,
    year_of,
    yearweek_of_index,
)

#: Column with the last week of a row's series, see :func:`fill_week_gaps`.
LAST_WEEK = "_last_week"
DEMAND_KEYS = ("regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3")


def valid_weeks(df: DataFrame, week_col: str = "yearweek") -> DataFrame:
    """Keep rows whose week is a real ISO week."""
    return df.where(is_valid_yearweek(week_col))


def series_bounds(df: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """First and last week, row count and distinct-week count per series."""
    return df.groupBy(*keys).agg(
        F.min("yearweek").alias("first_week"),
        F.max("yearweek").alias("last_week"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("yearweek").alias("n_weeks"),
    )


def missing_weeks(df: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Every ISO week absent from a series between its own first and last week."""
    keys = list(keys)
    observed = df.select(*keys, week_index("yearweek").alias("_i")).distinct()
    nxt = F.lead("_i").over(Window.partitionBy(*keys).orderBy("_i"))
    return (
        observed.withColumn("_next", nxt)
        .where(F.col("_next") - F.col("_i") > 1)
        .select(*keys, F.explode(F.sequence(F.col("_i") + 1, F.col("_next") - 1)).alias("_w"))
        .select(*keys, yearweek_of_index("_w").alias("yearweek"))
    )


def fill_week_gaps(
    df: DataFrame,
    keys: Sequence[str] = DEMAND_KEYS,
    defaults: dict[str, Column] | None = None,
    with_last: bool = False,
) -> DataFrame:
    """Add one row per missing week inside each series; observed rows are untouched.

    Single pass: rows are ordered per series by week, and each row emits
    itself followed by the weeks missing between it and the next observed
    week (``posexplode``; position 0 is the row itself).  Among rows of the
    same week only the last one can see a later week, so every gap is emitted
    once.  The output stays partitioned by the series keys, so windows on the
    same keys that follow need no further exchange.

    New rows carry the keys, the week, ``year``/``week`` split from it and the
    ``defaults`` for every other column (null when no default is given).  A default may use
    ``_next``, the ordinal of the observed week that ends the gap.  ``with_last`` adds
    ``LAST_WEEK``, read while the series is together, so :func:`keep_active` needn't gather it again.
    """
    keys = list(keys)
    defaults = defaults or {}
    w = Window.partitionBy(*keys).orderBy("_i")
    ordered = df.withColumn("_i", week_index("yearweek")).withColumn("_next", F.lead("_i").over(w))
    if with_last:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ordered = ordered.withColumn(LAST_WEEK, F.last("yearweek").over(whole))
    gaps = index_range(F.col("_i") + 1, F.col("_next") - 1)
    fanned = ordered.select(
        "*", F.posexplode(F.concat(F.array(F.col("_i")), gaps)).alias("_pos", "_w")
    )
    original = F.col("_pos") == 0
    new_week = yearweek_of_index("_w")
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in keys:
            cols.append(F.col(name))
        elif name == "yearweek":
            cols.append(F.when(original, F.col(name)).otherwise(new_week).alias(name))
        elif name == "year":
            cols.append(F.when(original, F.col(name)).otherwise(year_of(new_week)).alias(name))
        elif name == "week":
            cols.append(F.when(original, F.col(name)).otherwise(week_of(new_week)).alias(name))
        else:
            value = defaults.get(name, F.lit(None)).cast(field.dataType)
            cols.append(F.when(original, F.col(name)).otherwise(value).alias(name))
    if with_last:
        cols.append(F.col(LAST_WEEK))
    return fanned.select(*cols)


def keep_active(
    df: DataFrame, cutoff: Column, keys: Sequence[str] = DEMAND_KEYS
) -> DataFrame:
    """Keep every row of series whose last week is ``>= cutoff``.

    The test is for a row, not a sale.  Without a column ``LAST_WEEK``, ``max`` over the series
    window finds the last week.
    """
    if LAST_WEEK not in df.columns:
        df = df.withColumn(LAST_WEEK, F.max("yearweek").over(Window.partitionBy(*keys)))
    return df.where(F.col(LAST_WEEK) >= cutoff).drop(LAST_WEEK)


def dropped_series(
    df: DataFrame, cutoff: Column, keys: Sequence[str] = DEMAND_KEYS
) -> DataFrame:
    """Series whose last week is before ``cutoff``, with their span and totals."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min("yearweek").alias("first_week"),
            F.max("yearweek").alias("last_week"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("qty").alias("total_qty"),
        )
        .where(F.col("last_week") < cutoff)
    )


def horizon_rows(
    df: DataFrame, until_idx: Column, cutoff: Column, keys: Sequence[str] = DEMAND_KEYS
) -> DataFrame:
    """One row per series and week after its own last week through ``until_idx``.

    ``until_idx`` is a week ordinal (see :func:`demandlab.functions.weeks.week_index`).  Series
    whose last week is before ``cutoff`` get no rows.
    """
    keys = list(keys)
    last = df.groupBy(*keys).agg(F.max("yearweek").alias("_last")).where(F.col("_last") >= cutoff)
    span = index_range(week_index("_last") + 1, until_idx)
    return (
        last.select(*keys, F.explode(span).alias("_w"))
        .select(*keys, yearweek_of_index("_w").alias("yearweek"))
        .select(*keys, "yearweek", year_of("yearweek").alias("year"), week_of("yearweek").alias("week"))
    )
