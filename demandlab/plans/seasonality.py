"""The seasonality job: weekly sales to clipped seasonality indices and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import seasonality as ss
from demandlab.session import write_table
from demandlab.sources import tables

TREND = 17
SMOOTH = 5
MAX_WEEK = 52


def seasonality_indices(spark: SparkSession, root: str) -> DataFrame:
    """Indices per region, product and week; replaces the ``seasonality_indices`` table."""
    idx = ss.seasonality_index(tables.weekly_sales(spark, root), ss.SERIES_KEYS, TREND, SMOOTH, MAX_WEEK)
    return write_table(idx, spark, "seasonality_indices")


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Both indices averaged per region, product and week of year; written as a table."""
    profile = ss.seasonal_profile(seasonality_indices(spark, root))
    return write_table(profile, spark, "seasonal_profile")


def seasonal_profile_compat(spark: SparkSession, root: str) -> DataFrame:
    """The profile grouped also by the cleaned quantity, as originally written."""
    return ss.seasonal_profile(seasonality_indices(spark, root), compat=True)


def seasonal_peak_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The three weeks of year with the highest stable index per region and product."""
    return ss.peak_weeks(seasonal_profile(spark, root))


def seasonality_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by the seasonality job, per region."""
    return ss.input_audit(tables.weekly_sales(spark, root), MAX_WEEK)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# queries above; used by the test suite.
SEASONALITY_INDICES_SQL = """
WITH c AS (
  SELECT regionid, product, yearweek, CASE WHEN qty < 0 THEN 0.0 ELSE qty END AS qty
  FROM weekly_sales WHERE yearweek % 100 <= 52
), m AS (
  SELECT *, avg(qty) OVER (PARTITION BY regionid, product ORDER BY yearweek, qty ASC NULLS FIRST
                           ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM c
), s AS (
  SELECT *, stddev_samp(ma) OVER (PARTITION BY regionid, product ORDER BY yearweek, qty ASC NULLS FIRST
                                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS stddev
  FROM m
), r AS (
  SELECT *, ma + stddev AS upper_bound, ma - stddev AS lower_bound,
         CASE WHEN qty > ma + stddev THEN ma + stddev
              WHEN qty < ma - stddev THEN ma - stddev ELSE qty END AS refined
  FROM s
), sm AS (
  SELECT *, avg(refined) OVER (PARTITION BY regionid, product ORDER BY yearweek, qty ASC NULLS FIRST
                               ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed
  FROM r
)
SELECT regionid, product, yearweek, qty, ma, stddev, upper_bound, lower_bound, refined, smoothed,
       CASE WHEN smoothed = 0 THEN 1.0 ELSE qty / smoothed END AS seasonality_stable,
       CASE WHEN smoothed = 0 THEN 1.0 ELSE refined / smoothed END AS seasonality_unstable
FROM sm
"""

SEASONAL_PROFILE_SQL = f"""
SELECT regionid, product, CAST(yearweek % 100 AS INTEGER) AS week,
       avg(seasonality_stable) AS seasonality_stable,
       avg(seasonality_unstable) AS seasonality_unstable
FROM ({SEASONALITY_INDICES_SQL}) GROUP BY ALL
"""

SEASONAL_PROFILE_COMPAT_SQL = f"""
SELECT regionid, product, qty, CAST(yearweek % 100 AS INTEGER) AS week,
       avg(seasonality_stable) AS seasonality_stable,
       avg(seasonality_unstable) AS seasonality_unstable
FROM ({SEASONALITY_INDICES_SQL}) GROUP BY ALL
"""

SEASONALITY_INPUT_AUDIT_SQL = """
SELECT regionid, count(*) AS rows,
       count(*) FILTER (WHERE yearweek % 100 > 52) AS week53_rows,
       count(*) FILTER (WHERE qty < 0) AS negative_rows,
       count(*) FILTER (WHERE qty IS NULL) AS null_qty_rows,
       count(*) FILTER (WHERE yearweek % 100 <= 52) AS kept_rows,
       count(DISTINCT product) FILTER (WHERE yearweek % 100 <= 52) AS series
FROM weekly_sales GROUP BY ALL
"""

SEASONAL_PEAK_WEEKS_SQL = f"""
SELECT regionid, product, CAST(peak_rank AS INTEGER) AS peak_rank, week, seasonality_stable
FROM (
  SELECT *, row_number() OVER (PARTITION BY regionid, product
                               ORDER BY seasonality_stable DESC, week ASC) AS peak_rank
  FROM ({SEASONAL_PROFILE_SQL}) WHERE seasonality_stable IS NOT NULL
) WHERE peak_rank <= 3
"""
