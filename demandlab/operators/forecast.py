"""Moving average, ratio-to-trend seasonality and the short-horizon forecast.

Two modes exist for the demand job.  The default uses corrected formulas; the
``compat`` mode reproduces the original job as written:

* moving average - default: per series (five keys) ordered by week;
  compat: partitioned by (regionseg1, regionseg3, productseg2) only, ordered
  by account, item and week, so neighbouring items are averaged together;
* lookback - default: the 4 ISO weeks ending at the origin; compat: rows with
  ``origin - yearweek <= 3`` on plain integers, losing weeks across New Year;
* seasonal factor - default: the series' mean index for the target week number
  (1 when unseen); compat: the sum of all its indices when the series has any
  week 28, else 0, shown divided by 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.weeks import add_weeks, index_range, week_index, week_of, year_of, yearweek_of_index
from demandlab.operators.promotions import PRICE_COLUMNS, SALES_COLUMNS
from demandlab.operators.rolling import COPY_INDEX, COPY_WEIGHT, centered, safe_ratio
from demandlab.operators.series import DEMAND_KEYS

COMPAT_MA_KEYS = ("regionseg1", "regionseg3", "productseg2")

JOINED_COLUMNS = [*SALES_COLUMNS, *PRICE_COLUMNS, "promotion_check"]
FORECAST_COLUMNS = [*JOINED_COLUMNS, "moving_avg", "seasonality", "fcst", "fcst_timeseries"]


def demand_moving_average(df: DataFrame, size: int = 5, compat: bool = False) -> DataFrame:
    """Centered ``size``-row mean of qty; ties in week broken by qty, price and rebate."""
    tie = [F.col("qty").asc_nulls_first(), F.col("map_price").asc(), F.col("ir").asc()]
    if COPY_INDEX in df.columns:
        tie.append(F.col(COPY_INDEX).asc())
    if compat:
        # Filled weeks shrink so much in a shuffle that merging partitions by size would overload tasks.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, *COMPAT_MA_KEYS)
        w = centered(
            COMPAT_MA_KEYS,
            [F.col("regionseg2"), F.col("productseg3"), F.col("yearweek"), *tie],
            size,
        )
    else:
        w = centered(DEMAND_KEYS, [F.col("yearweek"), *tie], size)
    return df.withColumn("moving_avg", F.avg("qty").over(w))


def ratio_to_trend(df: DataFrame) -> DataFrame:
    """``seasonality = qty / moving_avg``; 1 when the average is 0."""
    return df.withColumn("seasonality", safe_ratio(F.col("qty"), F.col("moving_avg")))


def global_bounds(valid_sales: DataFrame, promo: DataFrame) -> DataFrame:
    """One row: first plan week, origin, highest week number, cutoff and horizon end."""
    first_plan = promo.select(F.min("planweek")).scalar()
    return valid_sales.agg(
        F.max("yearweek").alias("origin"),
        F.max(week_of("yearweek")).alias("max_week_number"),
    ).select(
        first_plan.alias("first_plan_week"),
        "origin",
        "max_week_number",
        add_weeks("origin", -7).alias("cutoff"),
        add_weeks("origin", 4).alias("horizon_end"),
    )


def origin_index_value() -> Column:
    """Aggregate giving the week ordinal of the last sales week."""
    return F.max(week_index("yearweek"))


def in_lookback(origin_idx: Column, lookback: int = 4, compat: bool = False) -> Column:
    """Rows inside the lookback ending at the origin (given as a week ordinal)."""
    yw = F.col("yearweek")
    origin = yearweek_of_index(origin_idx)
    if compat:
        return (origin - yw <= lookback - 1) & (yw <= origin)
    return (yw >= yearweek_of_index(origin_idx - (lookback - 1))) & (yw <= origin)


def _copies(df: DataFrame) -> Column:
    """How many equal rows a row stands for."""
    return F.col(COPY_WEIGHT) if COPY_WEIGHT in df.columns else F.lit(1)


def _level(active: DataFrame, inside: Column, lookback: int) -> list[Column]:
    """``fcst`` and ``base``: sums of qty and seasonality over the lookback / lookback."""
    total = lambda x: F.coalesce(F.sum(F.when(inside, F.col(x) * _copies(active))), F.lit(0.0)) / lookback
    return [total("qty").alias("fcst"), total("seasonality").alias("base")]


def trailing_level(
    active: DataFrame,
    origin_idx: Column,
    lookback: int = 4,
    compat: bool = False,
    keys: Sequence[str] = DEMAND_KEYS,
) -> DataFrame:
    """Trailing level per series; runs of copies may be compressed."""
    return active.groupBy(*keys).agg(*_level(active, in_lookback(origin_idx, lookback, compat), lookback))


def week_factors(active: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Mean non-null seasonality per series and week number."""
    known = F.when(F.col("seasonality").isNotNull(), _copies(active))
    return active.groupBy(*keys, week_of("yearweek").alias("week")).agg(
        F.try_divide(F.sum(F.col("seasonality") * known), F.sum(known)).alias("_factor")
    )


def forecast_rows(
    active: DataFrame,
    origin_idx: Column,
    until_idx: Column,
    lookback: int = 4,
    compat: bool = False,
    keys: Sequence[str] = DEMAND_KEYS,
    weeks: Sequence[Column] | None = None,
) -> DataFrame:
    """Forecast per series and week after its own last week through ``until_idx``.

    One aggregate per series gives the level (``fcst``, ``base``), the last
    week and, in compat mode, the summed factor; the horizon rows are
    generated from it, so they keep its partitioning.  The default factor
    (mean index per series and week number) is a second aggregate joined on
    (series, week).  Runs of copies in ``active`` may be compressed.

    A caller that knows which week numbers the forecast weeks can have names them in ``weeks``;
    the means of all others, which no forecast uses, are then neither computed nor shuffled.
    """
    keys = list(keys)
    inside = in_lookback(origin_idx, lookback, compat)
    aggs = [*_level(active, inside, lookback), F.max("yearweek").alias("_last")]
    if compat:
        aggs.append(
            F.when(
                F.bool_or(week_of("yearweek") == 28),
                F.coalesce(F.sum(F.col("seasonality") * _copies(active)), F.lit(0.0)),
            )
            .otherwise(F.lit(0.0))
            .alias("_s")
        )
    per_series = active.groupBy(*keys).agg(*aggs)
    span = index_range(week_index("_last") + 1, until_idx)
    rows = (
        per_series.select("*", F.explode(span).alias("_w"))
        .withColumn("yearweek", yearweek_of_index("_w"))
        .withColumn("year", year_of("yearweek"))
        .withColumn("week", week_of("yearweek"))
    )
    if compat:
        shown = F.col("_s") / lookback
        scale = F.col("_s")
    else:
        used = active if weeks is None else active.where(week_of("yearweek").isin(*weeks))
        rows = rows.join(week_factors(used, keys), [*keys, "week"], "left")
        shown = F.coalesce(F.col("_factor"), F.lit(1.0))
        scale = shown
    fts = F.when(F.col("base") == 0, F.lit(0.0)).otherwise(F.col("fcst") * scale / F.col("base"))
    return rows.select(
        *keys,
        "yearweek",
        "year",
        "week",
        "fcst",
        shown.alias("seasonality"),
        fts.alias("fcst_timeseries"),
    )


def forecast_table(active: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast rows as one 19-column table plus a ``row_kind`` column."""
    history = active.select(
        *JOINED_COLUMNS,
        "moving_avg",
        "seasonality",
        F.lit(0.0).alias("fcst"),
        F.lit(0.0).alias("fcst_timeseries"),
        F.lit("history").alias("row_kind"),
    )
    future = forecast.select(
        *DEMAND_KEYS,
        "yearweek",
        "year",
        "week",
        F.lit(0.0).alias("qty"),
        *[F.lit(0.0).alias(c) for c in PRICE_COLUMNS],
        F.lit("N").alias("promotion_check"),
        F.lit(0.0).alias("moving_avg"),
        "seasonality",
        "fcst",
        "fcst_timeseries",
        F.lit("forecast").alias("row_kind"),
    )
    return history.unionByName(future)


def level_and_actuals(
    valid_sales: DataFrame,
    first_origin: Column,
    origins: int = 8,
    lookback: int = 4,
    horizon: int = 4,
    keys: Sequence[str] = DEMAND_KEYS,
) -> DataFrame:
    """Trailing level and the following weeks' quantities per series and rolling origin.

    Origins are the ``origins`` weeks from week ordinal ``first_origin``.  One partial aggregate
    per series sums the few weeks that any origin needs; the origins are then read off those
    sums.  Columns: keys, ``o`` (week ordinal), ``level`` and ``actuals``, an array by horizon week.
    """
    offset = F.col("_i") - first_origin
    weeks = range(1 - lookback, origins + horizon)
    totals = [F.coalesce(F.sum(F.when(offset == w, F.col("qty"))), F.lit(0.0)).alias(f"_w{w}") for w in weeks]
    per_series = (
        valid_sales.withColumn("_i", week_index("yearweek")).groupBy(*keys).agg(F.min(offset).alias("_first"), *totals)
    )
    at_origin = [
        F.struct(
            F.lit(k).alias("k"),
            (sum(F.col(f"_w{k - b}") for b in reversed(range(lookback))) / lookback).alias("level"),
            F.array(*[F.col(f"_w{k + h}") for h in range(1, horizon + 1)]).alias("actuals"),
        )
        for k in range(origins)
    ]
    known = per_series.select(*keys, "_first", F.explode(F.array(*at_origin)).alias("_o")).where(
        F.col("_first") <= F.col("_o.k")
    )
    return known.select(*keys, (first_origin + F.col("_o.k")).cast("int").alias("o"), "_o.level", "_o.actuals")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def level_backtest(levels: DataFrame, horizon: int = 4) -> DataFrame:
    """Mean absolute error of the trailing level at every origin of :func:`level_and_actuals`."""
    errors = _total(F.transform("actuals", lambda a: F.abs(F.col("level") - a)))
    per_origin = levels.groupBy("o").agg(
        F.count(F.lit(1)).alias("series"),
        (F.sum(errors) / (F.count(F.lit(1)) * horizon)).alias("mae"),
        F.sum(_total(F.col("actuals"))).alias("actual_total"),
    )
    return per_origin.select(yearweek_of_index("o").alias("origin"), "series", "mae", "actual_total")


def level_errors_by(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Errors of the trailing level per group of series, over all origins and horizon weeks."""
    pairs = levels.select(*keys, "level", F.explode("actuals").alias("actual"))
    error = F.col("level") - F.col("actual")
    return (
        pairs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.sum("actual").alias("actual_total"),
            F.sum(F.abs(error)).alias("_errors"),
        )
        .withColumn("relative_error", F.when(F.col("actual_total") > 0, F.col("_errors") / F.col("actual_total")))
        .drop("_errors")
    )


def average_as_known(filled: DataFrame, known: str, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Add ``_window``: the five quantities around each row with the week that made each known.

    ``filled`` are gap-filled rows; column ``known`` holds the week ordinal from which on a row
    exists (for a filled week, the next observed week).  It never falls along a series, so the
    average as of an origin is the mean over the part of the window known by then.
    """
    tie = [F.col("qty").asc_nulls_first(), F.col("map_price").asc(), F.col("ir").asc(), F.col(COPY_INDEX).asc()]
    around = centered(keys, [F.col("yearweek"), *tie], 5)
    return filled.withColumn("_window", F.collect_list(F.struct(F.col(known).alias("known"), "qty")).over(around))


def seasonal_forecast_as_of(
    filled: DataFrame,
    known: str,
    first_origin: Column,
    origins: int = 8,
    lookback: int = 4,
    horizon: int = 4,
    active_weeks: int = 7,
    keys: Sequence[str] = DEMAND_KEYS,
) -> DataFrame:
    """The level and the seasonal forecasts each series would have had at rolling origins.

    A row is only copied to origins that use it: those shortly after its week, and those whose
    coming weeks have its week number.  Columns: keys, ``o``, ``fcst`` and ``seasonal``, an array
    by horizon week.
    """
    rows = average_as_known(filled, known, keys).withColumn("_i", week_index("yearweek"))

    def coming(o: Column, h: int) -> Column:
        return week_of(yearweek_of_index(o + h))

    calendar = F.array(
        *[
            F.struct(
                (first_origin + k).cast("int").alias("o"),
                F.array(*[coming(first_origin + k, h) for h in range(1, horizon + 1)]).alias("weeks"),
            )
            for k in range(origins)
        ]
    )
    number = week_of("yearweek")
    used = F.filter(
        calendar,
        lambda c: (F.col(known) <= c["o"])
        & ((F.col("_i") >= c["o"] - active_weeks) | F.array_contains(c["weeks"], number)),
    )
    at = rows.select(*keys, "_i", "qty", "_window", COPY_WEIGHT, number.alias("_week"), F.explode(used).alias("_c"))
    then = F.transform(
        F.filter("_window", lambda x: (x["known"] <= F.col("_c.o")) & x["qty"].isNotNull()), lambda x: x["qty"]
    )
    at = at.withColumn("_avg", F.when(F.size(then) > 0, _total(then) / F.size(then)))
    at = at.withColumn("_season", safe_ratio(F.col("qty"), F.col("_avg")))
    recent = F.col("_i") > F.col("_c.o") - lookback
    weight = F.col(COPY_WEIGHT)
    factors = []
    for h in range(horizon):
        mine = F.col("_season").isNotNull() & (F.col("_week") == F.col("_c.weeks")[h])
        total = F.sum(F.when(mine, F.col("_season") * weight)) / F.sum(F.when(mine, weight))
        factors.append(F.coalesce(total, F.lit(1.0)))
    per_series = at.groupBy(*keys, F.col("_c.o").alias("o")).agg(
        (F.coalesce(F.sum(F.when(recent, F.col("qty") * weight)), F.lit(0.0)) / lookback).alias("fcst"),
        (F.coalesce(F.sum(F.when(recent, F.col("_season") * weight)), F.lit(0.0)) / lookback).alias("_base"),
        F.max("_i").alias("_last"),
        F.array(*factors).alias("_factors"),
    )
    scaled = F.transform(
        "_factors", lambda f: F.when(F.col("_base") == 0, F.lit(0.0)).otherwise(F.col("fcst") * f / F.col("_base"))
    )
    active = per_series.where(F.col("_last") >= F.col("o") - active_weeks)
    return active.select(*keys, "o", "fcst", scaled.alias("seasonal"))


def seasonal_backtest(forecasts: DataFrame, levels: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Errors per origin of the plain level and of the seasonal forecast, over the same pairs."""
    joined = forecasts.join(levels.select(*keys, "o", "actuals"), [*keys, "o"])
    pairs = joined.select("o", "fcst", F.explode(F.arrays_zip("seasonal", "actuals")).alias("p"))
    return pairs.groupBy("o").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.avg(F.abs(F.col("fcst") - F.col("p.actuals"))).alias("level_mae"),
        F.avg(F.abs(F.col("p.seasonal") - F.col("p.actuals"))).alias("seasonal_mae"),
        F.sum("p.actuals").alias("actual_total"),
    )
