"""The weekly demand job and its stages.

Stages, each a lazy DataFrame over the previous one:

1. promotion plans trimmed to the first plan week, list prices repaired and
   derived prices recomputed (written as ``promotions_repaired``);
2. valid-week sales left-joined to the plans and flagged (``sales_with_promotions``);
3. a zero row for every missing ISO week inside each series (``sales_gap_filled``);
4. the centered five-row moving average and the ratio-to-trend seasonality
   (``demand_seasonality`` when asked for by itself);
5. series whose last week is before ``origin - 7`` weeks are dropped;
6. rows after each series' own last week through ``origin + 4`` weeks get a
   forecast scaled by the series' seasonality (``demand_forecast``).

Runs of identical sales rows are compressed before the windows and restored
after them, so a group of copies cannot overload one window task.

The origin is the last valid sales week, aggregated to one number and used as a
constant, so no week number is hard-coded and no data row passes through the driver.  Stage
outputs are written as Parquet tables and read back, which cuts the lineage of
this long plan the way the original job's intermediate files did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.weeks import add_weeks, is_valid_yearweek, week_index, week_of, yearweek_of_index
from demandlab.operators import forecast as fc
from demandlab.operators import promotions as pr
from demandlab.operators import series as se
from demandlab.operators.rolling import (
    COPY_INDEX,
    COPY_WEIGHT,
    compress_copies,
    expand_copies,
    expand_stored,
    repeat_rows,
    split_by_copies,
)
from demandlab.session import materialize, write_table
from demandlab.sources import tables

def gap_defaults() -> dict:
    """Values of the rows added for missing weeks: zero measures, flag ``N``."""
    return {
        "qty": F.lit(0.0),
        **{c: F.lit(0.0) for c in pr.PRICE_COLUMNS},
        "promotion_check": F.lit("N"),
    }

ACTIVE_WEEKS = 7
HORIZON = 4
LOOKBACK = 4
# Backtests use eight origins, the first eleven weeks before the last sales week.
ORIGINS = 8
FIRST_ORIGIN = 11


def _valid_sales(spark: SparkSession, root: str) -> DataFrame:
    return se.valid_weeks(tables.actual_sales(spark, root))


# -- lazy stages (no writes) -------------------------------------------------


def repaired_plans(spark: SparkSession, root: str) -> DataFrame:
    return pr.repair_promotions(tables.promotions(spark, root))


def joined_sales(spark: SparkSession, root: str) -> DataFrame:
    return pr.attach_promotions(tables.actual_sales(spark, root), repaired_plans(spark, root))


MA_HALO = 2  # half-width of the five-row moving average
TASK_ROWS = 500_000  # sales rows that one task sorts, on average


def _joined_compressed(spark: SparkSession, root: str) -> DataFrame:
    """Sales with promotions, long runs of identical sales rows compressed.

    Copies are counted on the raw sales rows, before the join, where rows are
    narrowest; identical sales rows stay identical after the join, and each
    compressed run keeps its copy numbering (see ``compress_copies``).  Columns that
    the job never uses, or derives from the week, are left out before counting.  The plans are
    stored first, so their real size decides how they are joined.

    The sales are shuffled once, for the join and for all windows over series.  Their rows shrink
    so much in a shuffle that merging partitions by size would overload the sorts that follow, so
    the number of tasks follows the number of rows.
    """
    used = _valid_sales(spark, root).select(*se.DEMAND_KEYS, "yearweek", "qty")
    tasks = max(spark.sparkContext.defaultParallelism, used.count() // TASK_ROWS + 1)
    sales = compress_copies(used, MA_HALO).repartition(tasks, *pr.ITEM_KEYS)
    plans = materialize(repaired_plans(spark, root), "repaired-plans")
    return pr.attach_promotions(sales, plans, keep=[COPY_INDEX, COPY_WEIGHT], in_place=True)


def _compressed_defaults() -> dict:
    return {**gap_defaults(), COPY_INDEX: F.lit(0), COPY_WEIGHT: F.lit(1)}


def _filled_compressed(spark: SparkSession, root: str, with_last: bool = False) -> DataFrame:
    return se.fill_week_gaps(_joined_compressed(spark, root), se.DEMAND_KEYS, _compressed_defaults(), with_last)


def _ratio_compressed(spark: SparkSession, root: str, compat: bool = False, with_last: bool = False) -> DataFrame:
    ma = fc.demand_moving_average(_filled_compressed(spark, root, with_last), compat=compat)
    return fc.ratio_to_trend(ma)


def filled_sales(spark: SparkSession, root: str) -> DataFrame:
    return expand_copies(_filled_compressed(spark, root))


def _origin_idx(spark: SparkSession, root: str):
    """Week ordinal of the forecast origin as a literal.

    Evaluated once with a one-column aggregate (only one number reaches the
    driver), so every later reference is a constant that Catalyst folds,
    instead of a subquery repeated in each expression that uses it.
    """
    value = _valid_sales(spark, root).select(fc.origin_index_value()).first()[0]
    return F.lit(value).cast("int")


def _active_ratio(spark: SparkSession, root: str, origin_idx, compat: bool = False) -> DataFrame:
    return se.keep_active(
        _ratio_compressed(spark, root, compat, with_last=True), yearweek_of_index(origin_idx - ACTIVE_WEEKS)
    )


# -- stage queries: each writes its own result table ---------------------------


def promotion_price_repair(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed plans with repaired list prices; written as ``promotions_repaired``."""
    return write_table(repaired_plans(spark, root), spark, "promotions_repaired")


def latest_plan_promotions(spark: SparkSession, root: str) -> DataFrame:
    """One repaired plan per account, item and target week: the latest plan week."""
    return pr.latest_plans(repaired_plans(spark, root))


def sales_with_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Valid-week sales with repaired promotion prices and the match flag."""
    return write_table(joined_sales(spark, root), spark, "sales_with_promotions")


def gap_filled_sales(spark: SparkSession, root: str) -> DataFrame:
    """Joined sales plus a zero row for every missing week inside each series."""
    return write_table(filled_sales(spark, root), spark, "sales_gap_filled")


def demand_moving_average(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Gap-filled rows with the centered five-row moving average of qty."""
    return expand_copies(fc.demand_moving_average(_filled_compressed(spark, root), compat=compat))


def demand_seasonality_ratio(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Moving-average rows with ``seasonality = qty / moving_avg``; written as a table."""
    name = "demand_seasonality_compat" if compat else "demand_seasonality"
    return write_table(expand_copies(_ratio_compressed(spark, root, compat)), spark, name)


def sales_global_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First plan week, forecast origin, highest week number, cutoff and horizon end."""
    return fc.global_bounds(_valid_sales(spark, root), tables.promotions(spark, root))


def active_series(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Seasonality rows of series whose last week reaches ``origin - 7`` weeks."""
    return expand_copies(_active_ratio(spark, root, _origin_idx(spark, root), compat))


def discontinued_series(spark: SparkSession, root: str) -> DataFrame:
    """Series the demand job drops because their last week is before the cutoff."""
    cutoff = yearweek_of_index(_origin_idx(spark, root) - ACTIVE_WEEKS)
    return se.dropped_series(_valid_sales(spark, root), cutoff)


def forecast_horizon_rows(spark: SparkSession, root: str) -> DataFrame:
    """Future weeks per active series, after its own last week through origin + 4."""
    origin = _origin_idx(spark, root)
    return se.horizon_rows(_valid_sales(spark, root), origin + HORIZON, yearweek_of_index(origin - ACTIVE_WEEKS))


def trailing_demand_level(spark: SparkSession, root: str) -> DataFrame:
    """Four-week trailing level of qty (``fcst``) and seasonality (``base``)."""
    origin_idx = _origin_idx(spark, root)
    return fc.trailing_level(_active_ratio(spark, root, origin_idx), origin_idx, LOOKBACK)


def _forecast_table(
    spark: SparkSession, root: str, compat_ma: bool, compat_forecast: bool, name: str
) -> DataFrame:
    """Whole job: the active series' seasonality rows are stored once, runs of copies compressed.

    They feed the level, the factors, the horizon and the history, in which all copies are
    restored; history and forecast rows are written together as table ``name``.
    """
    origin_idx = _origin_idx(spark, root)
    active = materialize(_active_ratio(spark, root, origin_idx, compat_ma), "active-series")
    # An active series ends at most ACTIVE_WEEKS before the origin, so its forecast starts here or later.
    coming = [week_of(yearweek_of_index(origin_idx + n)) for n in range(1 - ACTIVE_WEEKS, HORIZON + 1)]
    forecast = fc.forecast_rows(
        active, origin_idx, origin_idx + HORIZON, LOOKBACK, compat_forecast, weeks=coming
    )
    return write_table(fc.forecast_table(expand_stored(active), forecast), spark, name)


def _forecast_part(table: DataFrame) -> DataFrame:
    return table.where(F.col("row_kind") == "forecast").select(
        *se.DEMAND_KEYS, "yearweek", "fcst", "seasonality", "fcst_timeseries"
    )


def demand_forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows scaled by the series' mean index for the target week number."""
    return _forecast_part(_forecast_table(spark, root, False, False, "demand_forecast"))


def demand_forecast_rows_compat(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows with the integer lookback and the summed week-28 factor."""
    return _forecast_part(
        _forecast_table(spark, root, False, True, "demand_forecast_rows_compat")
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Whole demand job with corrected formulas: history and forecast, 19 columns."""
    table = _forecast_table(spark, root, False, False, "demand_forecast")
    return table.select(*fc.FORECAST_COLUMNS)


def demand_forecast_compat(spark: SparkSession, root: str) -> DataFrame:
    """Whole demand job with the original formulas as written, 19 columns."""
    table = _forecast_table(spark, root, True, True, "demand_forecast_compat")
    return table.select(*fc.FORECAST_COLUMNS)


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly qty with and without a matched promotion per region and group."""
    return pr.promotion_lift(joined_sales(spark, root))


def promotion_weekly_lift(spark: SparkSession, root: str) -> DataFrame:
    """The same comparison per product group and week of year, apart from seasonality."""
    return pr.promotion_lift(joined_sales(spark, root), ("productseg2", "week"))


def _backtest_levels(spark: SparkSession, root: str) -> DataFrame:
    first = _origin_idx(spark, root) - FIRST_ORIGIN
    return fc.level_and_actuals(_valid_sales(spark, root), first, ORIGINS, LOOKBACK, HORIZON)


def naive_level_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the trailing-level forecast at eight rolling origins."""
    return fc.level_backtest(_backtest_levels(spark, root))


def forecast_error_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Size and direction of the trailing level's errors per region and product group."""
    return fc.level_errors_by(_backtest_levels(spark, root), ("regionseg1", "productseg2"))


def seasonal_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Does seasonality improve the forecast?  Both errors at eight rolling origins.

    Each forecast uses only sales up to its origin.  Sales are joined, gap-filled and ordered
    once for all origins.
    """
    first = _origin_idx(spark, root) - FIRST_ORIGIN
    joined = _joined_compressed(spark, root).withColumn("_known", week_index("yearweek"))
    filled = se.fill_week_gaps(joined, se.DEMAND_KEYS, {**_compressed_defaults(), "_known": F.col("_next")})
    forecasts = fc.seasonal_forecast_as_of(filled, "_known", first, ORIGINS, LOOKBACK, HORIZON, ACTIVE_WEEKS)
    errors = fc.seasonal_backtest(forecasts, _backtest_levels(spark, root))
    origins = spark.range(ORIGINS).select((first + F.col("id")).cast("int").alias("o")).where(F.col("o").isNotNull())
    return origins.join(errors, "o", "left").select(
        yearweek_of_index("o").alias("origin"),
        F.coalesce(F.col("_pairs") / HORIZON, F.lit(0)).cast("long").alias("series"),
        "level_mae",
        "seasonal_mae",
        F.coalesce("actual_total", F.lit(0.0)).alias("actual_total"),
    )


PLAN_QUERY = """
WITH plan AS (
  SELECT regionseg1, productseg2, yearweek, count(*) AS series,
         sum(fcst) AS level_qty, sum(fcst_timeseries) AS forecast_qty
  FROM {forecast}
  WHERE yearweek > (SELECT max(yearweek) FROM {sales})
  GROUP BY regionseg1, productseg2, yearweek
), last_year AS (
  SELECT regionseg1, productseg2, yearweek + 100 AS yearweek, sum(qty) AS last_year_qty
  FROM {sales}
  GROUP BY regionseg1, productseg2, yearweek
)
SELECT regionseg1, productseg2, yearweek, series, level_qty, forecast_qty, last_year_qty
FROM plan LEFT JOIN last_year USING (regionseg1, productseg2, yearweek)
"""


def demand_plan(spark: SparkSession, root: str) -> DataFrame:
    """Forecast per region, product group and coming week beside the same week a year ago."""
    return spark.sql(PLAN_QUERY, forecast=demand_forecast_rows(spark, root), sales=_valid_sales(spark, root))


def series_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last week, rows and distinct weeks of every valid-week series."""
    return se.series_bounds(_valid_sales(spark, root))


def missing_series_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Every ISO week missing inside a series' own span."""
    return se.missing_weeks(_valid_sales(spark, root))


def iso_week_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sales week moved by -53, -1, 1, 4, 52 and 105 ISO weeks."""
    offsets = F.array(*[F.lit(n) for n in (-53, -1, 1, 4, 52, 105)])
    weeks = tables.actual_sales(spark, root).select("yearweek").distinct()
    return weeks.select("yearweek", F.explode(offsets).alias("offset")).select(
        "yearweek", "offset", add_weeks("yearweek", F.col("offset")).alias("shifted")
    )


def iso_weeks_in_year(spark: SparkSession, root: str) -> DataFrame:
    """52 or 53 for every year that appears in either sales table."""
    from demandlab.functions.weeks import weeks_in_year, year_of

    years = (
        tables.actual_sales(spark, root)
        .select(year_of("yearweek").alias("year"))
        .unionByName(tables.weekly_sales(spark, root).select(year_of("yearweek").alias("year")))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    return years.select("year", weeks_in_year("year").alias("weeks"))


def quarantine_reason():
    """First failing rule of a sales row, or null for a clean row."""
    return (
        F.when(~is_valid_yearweek("yearweek"), F.lit("invalid_week"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(
            (F.col("year").isNotNull() & (F.col("year") != F.floor(F.col("yearweek") / 100)))
            | (F.col("week").isNotNull() & (F.col("week") != week_of("yearweek"))),
            F.lit("week_mismatch"),
        )
    )


def split_quarantine(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into clean rows and quarantined rows with a reason.

    Only rows that may have copies are grouped, with a partial aggregate, so a group of
    copies holding a large share of the table is combined before the shuffle.
    A clean group yields one clean row and ``k - 1`` rows quarantined as
    ``repeat``; an invalid group is quarantined in full with its first reason.
    """
    cols = sales.columns
    single, repeated = split_by_copies(sales, 1)
    grouped = repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    counted = single.withColumn("_k", F.lit(1).cast("long")).unionByName(grouped)
    groups = materialize(counted.withColumn("_reason", quarantine_reason()), "sales-groups")
    clean = groups.where(F.col("_reason").isNull()).select(*cols)
    spare = F.col("_k") - F.when(F.col("_reason").isNull(), 1).otherwise(0)
    bad = groups.select(*cols, F.coalesce("_reason", F.lit("repeat")).alias("reason"), spare.alias("_n"))
    return clean, repeat_rows(bad, "_n").select(*cols, "reason")


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined sales rows with their reason.

    The sales are grouped once; ``sales_clean`` and ``sales_quarantined`` are written from the groups.
    """
    clean, quarantined = split_quarantine(tables.actual_sales(spark, root))
    write_table(clean, spark, "sales_clean")
    return write_table(quarantined, spark, "sales_quarantined")


def sales_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten sales rows in key order (a top-k, not a full sort)."""
    order = [
        F.col(c).asc_nulls_first()
        for c in ("regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3")
    ] + [F.col("yearweek").asc_nulls_first(), F.col("qty").asc_nulls_first()]
    return tables.actual_sales(spark, root).orderBy(*order).limit(10)


def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct items sold per region and week."""
    sales = tables.actual_sales(spark, root).where(F.col("qty") > 0)
    return sales.groupBy("regionseg1", "yearweek").agg(
        F.approx_count_distinct("productseg3", 0.01).alias("items_est")
    )


def approx_qty_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly qty per product group."""
    sales = _valid_sales(spark, root).where(F.col("qty").isNotNull())
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], 10000)
    return (
        sales.groupBy("productseg2")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "productseg2",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what several of the queries above return.  Used by the test suite.
# ISO helpers written inline: a yearweek is valid when its week lies in
# 1..week(Dec 28); its Monday is Jan 4's Monday plus (week - 1) weeks.
# ---------------------------------------------------------------------------

SERIES_WEEK_BOUNDS_SQL = """
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       min(yearweek) AS first_week, max(yearweek) AS last_week,
       count(*) AS n_rows, count(DISTINCT yearweek) AS n_weeks
FROM actual_sales
WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
GROUP BY ALL
"""

DISCONTINUED_SERIES_SQL = """
WITH valid AS (
  SELECT * FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), origin AS (
  SELECT max(yearweek) AS o FROM valid
), cut AS (
  SELECT isoyear(m - 49) * 100 + week(m - 49) AS cutoff
  FROM (SELECT make_date(o // 100, 1, 4) - CAST(isodow(make_date(o // 100, 1, 4)) - 1 AS INTEGER)
               + CAST((o % 100 - 1) * 7 AS INTEGER) AS m FROM origin)
)
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       min(yearweek) AS first_week, max(yearweek) AS last_week,
       count(*) AS n_rows, sum(qty) AS total_qty
FROM valid
GROUP BY ALL
HAVING max(yearweek) < (SELECT cutoff FROM cut)
"""

SALES_GLOBAL_BOUNDS_SQL = """
WITH valid AS (
  SELECT yearweek FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), o AS (
  SELECT max(yearweek) AS origin, max(yearweek % 100) AS max_week_number FROM valid
), m AS (
  SELECT *, make_date(origin // 100, 1, 4) - CAST(isodow(make_date(origin // 100, 1, 4)) - 1 AS INTEGER)
            + CAST((origin % 100 - 1) * 7 AS INTEGER) AS monday FROM o
)
SELECT (SELECT min(planweek) FROM promotions) AS first_plan_week,
       origin, max_week_number,
       isoyear(monday - 49) * 100 + week(monday - 49) AS cutoff,
       isoyear(monday + 28) * 100 + week(monday + 28) AS horizon_end
FROM m
"""

ISO_WEEKS_IN_YEAR_SQL = """
SELECT DISTINCT y AS year, week(make_date(y, 12, 28)) AS weeks
FROM (SELECT yearweek // 100 AS y FROM actual_sales
      UNION ALL SELECT yearweek // 100 FROM weekly_sales)
"""

ISO_WEEK_SHIFT_SQL = """
WITH w AS (SELECT DISTINCT yearweek FROM actual_sales),
o AS (SELECT unnest([-53, -1, 1, 4, 52, 105]) AS "offset"),
m AS (
  SELECT yearweek,
         CASE WHEN yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
              THEN make_date(yearweek // 100, 1, 4)
                   - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)
                   + CAST((yearweek % 100 - 1) * 7 AS INTEGER) END AS monday
  FROM w
)
SELECT yearweek, "offset",
       CAST(isoyear(monday + "offset" * 7) * 100 + week(monday + "offset" * 7) AS INTEGER) AS shifted
FROM m, o
"""

MISSING_SERIES_WEEKS_SQL = """
WITH valid AS (
  SELECT DISTINCT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         make_date(yearweek // 100, 1, 4) - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)
         + CAST((yearweek % 100 - 1) * 7 AS INTEGER) AS monday
  FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), span AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         min(monday) AS lo, max(monday) AS hi
  FROM valid GROUP BY ALL
), cal AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS monday
  FROM span
)
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       CAST(isoyear(monday) * 100 + week(monday) AS INTEGER) AS yearweek
FROM (SELECT * FROM cal EXCEPT SELECT * FROM valid)
"""

PROMOTION_PRICE_REPAIR_SQL = """
WITH kept AS (
  SELECT * FROM promotions WHERE targetweek >= (SELECT min(planweek) FROM promotions)
), price AS (
  SELECT productgroup, item,
         CASE WHEN bool_or(map_price = 0)
              THEN CASE WHEN count(*) FILTER (WHERE map_price > 0) > 0
                        THEN sum(map_price) / count(*) FILTER (WHERE map_price > 0)
                        ELSE 0.0 END
              ELSE arg_min(map_price, (targetweek, planweek, map_price)) END AS p
  FROM kept GROUP BY ALL
), j AS (
  SELECT k.*, price.p FROM kept k JOIN price USING (productgroup, item)
)
SELECT regionseg, salesid, productgroup, item, targetweek, planweek,
       p AS map_price,
       CASE WHEN p = 0 THEN 0.0 ELSE ir END AS ir,
       CASE WHEN p = 0 THEN 0.0 ELSE p - ir END AS pmap,
       CASE WHEN p = 0 THEN 0.0 ELSE floor(0.9 * (p - ir) + 0.5) END AS pmap10,
       CASE WHEN p = 0 OR p - ir = 0 THEN 0.0 ELSE 1 - 0.9 * (p - ir) / p END AS pro_percent
FROM j
"""

LATEST_PLAN_PROMOTIONS_SQL = f"""
WITH repaired AS ({PROMOTION_PRICE_REPAIR_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY regionseg, salesid, productgroup, item, targetweek
    ORDER BY planweek DESC, ir ASC, pmap10 ASC) AS rn
  FROM repaired
)
SELECT regionseg, salesid, productgroup, item, targetweek, planweek,
       map_price, ir, pmap, pmap10, pro_percent
FROM ranked WHERE rn = 1
"""

SALES_WITH_PROMOTIONS_SQL = f"""
WITH repaired AS ({PROMOTION_PRICE_REPAIR_SQL}),
s AS (
  SELECT * FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
)
SELECT s.regionseg1, s.productseg2, s.regionseg2, s.regionseg3, s.productseg3, s.yearweek,
       CAST(s.yearweek // 100 AS INTEGER) AS year, CAST(s.yearweek % 100 AS INTEGER) AS week, s.qty,
       coalesce(r.map_price, 0.0) AS map_price, coalesce(r.ir, 0.0) AS ir,
       coalesce(r.pmap, 0.0) AS pmap, coalesce(r.pmap10, 0.0) AS pmap10,
       coalesce(r.pro_percent, 0.0) AS pro_percent,
       CASE WHEN r.item IS NULL THEN 'N' ELSE 'Y' END AS promotion_check
FROM s LEFT JOIN repaired r
  ON s.regionseg1 = r.regionseg AND s.productseg2 = r.productgroup
 AND s.regionseg2 = r.salesid AND s.productseg3 = r.item AND s.yearweek = r.targetweek
"""

PROMOTION_LIFT_SQL = f"""
WITH j AS ({SALES_WITH_PROMOTIONS_SQL})
SELECT regionseg1, productseg2,
       count(*) FILTER (WHERE promotion_check = 'Y') AS promo_rows,
       count(*) FILTER (WHERE promotion_check = 'N') AS plain_rows,
       avg(qty) FILTER (WHERE promotion_check = 'Y') AS promo_avg_qty,
       avg(qty) FILTER (WHERE promotion_check = 'N') AS plain_avg_qty,
       CASE WHEN avg(qty) FILTER (WHERE promotion_check = 'N') <> 0
            THEN avg(qty) FILTER (WHERE promotion_check = 'Y')
                 / avg(qty) FILTER (WHERE promotion_check = 'N') END AS lift
FROM j GROUP BY ALL
"""

GAP_FILLED_SALES_SQL = f"""
WITH j AS ({SALES_WITH_PROMOTIONS_SQL}),
m AS (
  SELECT DISTINCT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         make_date(yearweek // 100, 1, 4) - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)
         + CAST((yearweek % 100 - 1) * 7 AS INTEGER) AS monday
  FROM j
), span AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, min(monday) lo, max(monday) hi
  FROM m GROUP BY ALL
), cal AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS monday
  FROM span
), gaps AS (SELECT * FROM cal EXCEPT SELECT * FROM m)
SELECT * FROM j
UNION ALL
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       CAST(isoyear(monday) * 100 + week(monday) AS INTEGER) AS yearweek,
       CAST(isoyear(monday) AS INTEGER) AS year, CAST(week(monday) AS INTEGER) AS week,
       0.0 AS qty, 0.0, 0.0, 0.0, 0.0, 0.0, 'N'
FROM gaps
"""

DEMAND_SEASONALITY_RATIO_SQL = f"""
WITH g AS ({GAP_FILLED_SALES_SQL}),
ma AS (
  SELECT *, avg(qty) OVER (
    PARTITION BY regionseg1, productseg2, regionseg2, regionseg3, productseg3
    ORDER BY yearweek, qty ASC NULLS FIRST, map_price, ir
    ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS moving_avg
  FROM g
)
SELECT *, CASE WHEN moving_avg = 0 THEN 1.0 ELSE qty / moving_avg END AS seasonality FROM ma
"""

DEMAND_MOVING_AVERAGE_SQL = f"""
SELECT * EXCLUDE (seasonality) FROM ({DEMAND_SEASONALITY_RATIO_SQL})
"""

ACTIVE_SERIES_SQL = f"""
WITH r AS ({DEMAND_SEASONALITY_RATIO_SQL}),
b AS ({SALES_GLOBAL_BOUNDS_SQL})
SELECT * EXCLUDE (last_week) FROM (
  SELECT *, max(yearweek) OVER (
    PARTITION BY regionseg1, productseg2, regionseg2, regionseg3, productseg3) AS last_week
  FROM r)
WHERE last_week >= (SELECT cutoff FROM b)
"""

TRAILING_DEMAND_LEVEL_SQL = f"""
WITH a AS ({ACTIVE_SERIES_SQL}),
b AS ({SALES_GLOBAL_BOUNDS_SQL}),
lb AS (
  SELECT origin,
         isoyear(m - 21) * 100 + week(m - 21) AS lo
  FROM (SELECT origin, make_date(origin // 100, 1, 4) - CAST(isodow(make_date(origin // 100, 1, 4)) - 1 AS INTEGER)
               + CAST((origin % 100 - 1) * 7 AS INTEGER) AS m FROM b)
)
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       coalesce(sum(qty) FILTER (WHERE yearweek BETWEEN (SELECT lo FROM lb) AND (SELECT origin FROM lb)), 0) / 4 AS fcst,
       coalesce(sum(seasonality) FILTER (WHERE yearweek BETWEEN (SELECT lo FROM lb) AND (SELECT origin FROM lb)), 0) / 4 AS base
FROM a GROUP BY ALL
"""

FORECAST_HORIZON_ROWS_SQL = f"""
WITH a AS ({ACTIVE_SERIES_SQL}),
b AS ({SALES_GLOBAL_BOUNDS_SQL}),
last AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         make_date(max(yearweek) // 100, 1, 4) - CAST(isodow(make_date(max(yearweek) // 100, 1, 4)) - 1 AS INTEGER)
         + CAST((max(yearweek) % 100 - 1) * 7 AS INTEGER) AS lm
  FROM a GROUP BY ALL
), he AS (
  SELECT make_date(horizon_end // 100, 1, 4) - CAST(isodow(make_date(horizon_end // 100, 1, 4)) - 1 AS INTEGER)
         + CAST((horizon_end % 100 - 1) * 7 AS INTEGER) AS hm FROM b
), rows AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         CAST(unnest(generate_series(lm + 7, (SELECT hm FROM he), INTERVAL 7 DAY)) AS DATE) AS d
  FROM last WHERE lm + 7 <= (SELECT hm FROM he)
)
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
       CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS yearweek,
       CAST(isoyear(d) AS INTEGER) AS year, CAST(week(d) AS INTEGER) AS week
FROM rows
"""

DEMAND_FORECAST_ROWS_SQL = f"""
WITH a AS ({ACTIVE_SERIES_SQL}),
h AS ({FORECAST_HORIZON_ROWS_SQL}),
l AS ({TRAILING_DEMAND_LEVEL_SQL}),
f AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         yearweek % 100 AS week, avg(seasonality) AS factor
  FROM a GROUP BY ALL
)
SELECT h.regionseg1, h.productseg2, h.regionseg2, h.regionseg3, h.productseg3, h.yearweek,
       l.fcst, coalesce(f.factor, 1.0) AS seasonality,
       CASE WHEN l.base = 0 THEN 0.0 ELSE l.fcst * coalesce(f.factor, 1.0) / l.base END AS fcst_timeseries
FROM h
JOIN l USING (regionseg1, productseg2, regionseg2, regionseg3, productseg3)
LEFT JOIN f USING (regionseg1, productseg2, regionseg2, regionseg3, productseg3, week)
"""

DEMAND_FORECAST_ROWS_COMPAT_SQL = f"""
WITH a AS ({ACTIVE_SERIES_SQL}),
h AS ({FORECAST_HORIZON_ROWS_SQL}),
b AS ({SALES_GLOBAL_BOUNDS_SQL}),
l AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3,
         coalesce(sum(qty) FILTER (WHERE (SELECT origin FROM b) - yearweek <= 3
                                     AND yearweek <= (SELECT origin FROM b)), 0) / 4 AS fcst,
         coalesce(sum(seasonality) FILTER (WHERE (SELECT origin FROM b) - yearweek <= 3
                                             AND yearweek <= (SELECT origin FROM b)), 0) / 4 AS base,
         CASE WHEN bool_or(yearweek % 100 = 28) THEN coalesce(sum(seasonality), 0) ELSE 0 END AS s
  FROM a GROUP BY ALL
)
SELECT h.regionseg1, h.productseg2, h.regionseg2, h.regionseg3, h.productseg3, h.yearweek,
       l.fcst, l.s / 4 AS seasonality,
       CASE WHEN l.base = 0 THEN 0.0 ELSE l.fcst * l.s / l.base END AS fcst_timeseries
FROM h JOIN l USING (regionseg1, productseg2, regionseg2, regionseg3, productseg3)
"""

SALES_QUARANTINE_SQL = """
WITH g AS (
  SELECT regionseg1, productseg1, productseg2, regionseg2, regionseg3, productseg3,
         yearweek, year, week, qty, count(*) AS k
  FROM actual_sales GROUP BY ALL
), r AS (
  SELECT *, CASE
      WHEN NOT (yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))) THEN 'invalid_week'
      WHEN qty IS NULL THEN 'null_qty'
      WHEN (year IS NOT NULL AND year <> yearweek // 100)
        OR (week IS NOT NULL AND week <> yearweek % 100) THEN 'week_mismatch'
    END AS reason
  FROM g
), q AS (
  SELECT * EXCLUDE (k), k AS n FROM r WHERE reason IS NOT NULL
  UNION ALL
  SELECT * EXCLUDE (k, reason), 'repeat' AS reason, k - 1 AS n FROM r WHERE reason IS NULL AND k > 1
)
SELECT regionseg1, productseg1, productseg2, regionseg2, regionseg3, productseg3,
       yearweek, year, week, qty, reason
FROM q, range(n) t(i)
"""

NAIVE_LEVEL_BACKTEST_SQL = """
WITH v AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, yearweek, qty,
         CAST(date_diff('day', DATE '1970-01-05',
              make_date(yearweek // 100, 1, 4) - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)
              + CAST((yearweek % 100 - 1) * 7 AS INTEGER)) / 7 AS INTEGER) AS i
  FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), w AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, i, coalesce(sum(qty), 0) AS q
  FROM v GROUP BY ALL
), s AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, min(i) AS first_i FROM w GROUP BY ALL
), o AS (
  SELECT (SELECT max(i) FROM v) - 11 + k AS o FROM range(8) t(k)
), so AS (
  SELECT s.*, o.o FROM s JOIN o ON s.first_i <= o.o
), lv AS (
  SELECT so.regionseg1, so.productseg2, so.regionseg2, so.regionseg3, so.productseg3, so.o,
         coalesce(sum(w.q) FILTER (WHERE w.i BETWEEN so.o - 3 AND so.o), 0) / 4 AS level,
         coalesce(sum(w.q) FILTER (WHERE w.i = so.o + 1), 0) AS a1,
         coalesce(sum(w.q) FILTER (WHERE w.i = so.o + 2), 0) AS a2,
         coalesce(sum(w.q) FILTER (WHERE w.i = so.o + 3), 0) AS a3,
         coalesce(sum(w.q) FILTER (WHERE w.i = so.o + 4), 0) AS a4
  FROM so LEFT JOIN w USING (regionseg1, productseg2, regionseg2, regionseg3, productseg3)
  GROUP BY ALL
)
SELECT CAST(isoyear(DATE '1970-01-05' + CAST(o * 7 AS INTEGER)) * 100
            + week(DATE '1970-01-05' + CAST(o * 7 AS INTEGER)) AS INTEGER) AS origin,
       count(*) AS series,
       sum(abs(level - a1) + abs(level - a2) + abs(level - a3) + abs(level - a4)) / (4 * count(*)) AS mae,
       sum(a1 + a2 + a3 + a4) AS actual_total
FROM lv GROUP BY o
"""

PROMOTION_WEEKLY_LIFT_SQL = f"""
SELECT productseg2, week, promo_rows, plain_rows, promo_avg_qty, plain_avg_qty,
       CASE WHEN plain_avg_qty <> 0 THEN promo_avg_qty / plain_avg_qty END AS lift
FROM (
  SELECT productseg2, week,
         count(*) FILTER (WHERE promotion_check = 'Y') AS promo_rows,
         count(*) FILTER (WHERE promotion_check = 'N') AS plain_rows,
         avg(qty) FILTER (WHERE promotion_check = 'Y') AS promo_avg_qty,
         avg(qty) FILTER (WHERE promotion_check = 'N') AS plain_avg_qty
  FROM ({SALES_WITH_PROMOTIONS_SQL}) GROUP BY ALL
)
"""

DEMAND_PLAN_SQL = f"""
WITH v AS (
  SELECT * FROM actual_sales WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
)
SELECT f.regionseg1, f.productseg2, f.yearweek, count(*) AS series, sum(f.fcst) AS level_qty,
       sum(f.fcst_timeseries) AS forecast_qty,
       (SELECT sum(v.qty) FROM v WHERE v.regionseg1 = f.regionseg1 AND v.productseg2 = f.productseg2
                                   AND v.yearweek = f.yearweek - 100) AS last_year_qty
FROM ({DEMAND_FORECAST_ROWS_SQL}) f
WHERE f.yearweek > (SELECT max(yearweek) FROM v)
GROUP BY f.regionseg1, f.productseg2, f.yearweek
"""
