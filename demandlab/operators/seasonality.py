"""Outlier-clipped weekly seasonality indices and the week-of-year profile.

Pipeline per series (region, product):

1. drop weeks above ``max_week`` (week 53) and clamp negative quantities to 0,
   before any window runs;
2. ``ma``       - centered moving average of qty over ``trend`` rows;
3. ``stddev``   - sample deviation of ``ma`` over ``smooth`` rows;
4. ``refined``  - qty clipped to ``ma +/- stddev``;
5. ``smoothed`` - moving average of ``refined`` over ``smooth`` rows;
6. the stable index ``qty/smoothed`` and the unstable index ``refined/smoothed``.

The three windows share keys and ordering, so the plan has a single exchange on
the series keys and a single sort.  Runs of identical rows are compressed
before the windows and restored after them (see
:func:`demandlab.operators.rolling.compress_copies`), so a group of copies
holding a large share of the table does not end up in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.weeks import week_of
from demandlab.operators.rolling import (
    COPY_INDEX,
    COPY_WEIGHT,
    centered,
    clamp_negative,
    clip_to_band,
    compress_copies,
    expand_copies,
    half_width,
    safe_ratio,
)

SERIES_KEYS = ("regionid", "product")

INDEX_COLUMNS = [
    "yearweek",
    "qty",
    "ma",
    "stddev",
    "upper_bound",
    "lower_bound",
    "refined",
    "smoothed",
    "seasonality_stable",
    "seasonality_unstable",
]


def clean_weekly(df: DataFrame, max_week: int = 52, week_col: str = "yearweek") -> DataFrame:
    """Drop weeks above ``max_week`` and clamp negative quantities."""
    return df.where(week_of(week_col) <= max_week).withColumn("qty", clamp_negative(F.col("qty")))


def seasonality_index(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    trend: int = 17,
    smooth: int = 5,
    max_week: int = 52,
) -> DataFrame:
    """Add ma, stddev, bounds, refined, smoothed and both indices to every kept row."""
    halo = half_width(trend) + 2 * half_width(smooth)
    keys = list(keys)
    order = [F.col("yearweek").asc(), F.col("qty").asc_nulls_first(), F.col(COPY_INDEX).asc()]
    w_trend = centered(keys, order, trend)
    w_smooth = centered(keys, order, smooth)
    cleaned = compress_copies(clean_weekly(df.select(*keys, "yearweek", "qty"), max_week), halo)
    with_ma = cleaned.withColumn("ma", F.avg("qty").over(w_trend))
    with_sd = with_ma.withColumn("stddev", F.stddev_samp("ma").over(w_smooth))
    banded = (
        with_sd.withColumn("upper_bound", F.col("ma") + F.col("stddev"))
        .withColumn("lower_bound", F.col("ma") - F.col("stddev"))
        .withColumn(
            "refined", clip_to_band(F.col("qty"), F.col("lower_bound"), F.col("upper_bound"))
        )
    )
    smoothed = banded.withColumn("smoothed", F.avg("refined").over(w_smooth))
    indexed = smoothed.select(
        *keys,
        "yearweek",
        "qty",
        "ma",
        "stddev",
        "upper_bound",
        "lower_bound",
        "refined",
        "smoothed",
        safe_ratio(F.col("qty"), F.col("smoothed")).alias("seasonality_stable"),
        safe_ratio(F.col("refined"), F.col("smoothed")).alias("seasonality_unstable"),
        COPY_INDEX,
        COPY_WEIGHT,
    )
    return expand_copies(indexed)


def seasonal_profile(
    indices: DataFrame, keys: Sequence[str] = SERIES_KEYS, compat: bool = False
) -> DataFrame:
    """Average both indices per series and week of year.

    ``compat=True`` also groups by the cleaned quantity, as the original job's
    ``GROUP BY`` did, so the same week of two years is only averaged together
    when both years sold the same quantity.
    """
    keys = list(keys)
    group = keys + (["qty"] if compat else []) + [week_of("yearweek").alias("week")]
    return indices.groupBy(*group).agg(
        F.avg("seasonality_stable").alias("seasonality_stable"),
        F.avg("seasonality_unstable").alias("seasonality_unstable"),
    )


def input_audit(df: DataFrame, max_week: int = 52) -> DataFrame:
    """Rows the seasonality job keeps and drops, per region."""
    over = week_of("yearweek") > max_week
    return df.groupBy("regionid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(over).alias("week53_rows"),
        F.count_if(F.col("qty") < 0).alias("negative_rows"),
        F.count_if(F.col("qty").isNull()).alias("null_qty_rows"),
        F.count_if(~over).alias("kept_rows"),
        F.count_distinct(F.when(~over, F.col("product"))).alias("series"),
    )


def peak_weeks(profile: DataFrame, keys: Sequence[str] = SERIES_KEYS, top: int = 3) -> DataFrame:
    """The ``top`` weeks of year with the highest stable index per series.

    Ties go to the earlier week.  The window is per series over the profile,
    which has at most 52 rows per series, so no group grows with the data.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(
        F.col("seasonality_stable").desc_nulls_last(), F.col("week").asc()
    )
    ranked = profile.where(F.col("seasonality_stable").isNotNull()).withColumn(
        "peak_rank", F.row_number().over(order).cast("int")
    )
    return ranked.where(F.col("peak_rank") <= top).select(
        *keys, "peak_rank", "week", "seasonality_stable"
    )
