"""Alerts for sales series that fall silent, kept right while late sales still arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.weeks import week_index, yearweek_of_index
from demandlab.operators.series import DEMAND_KEYS, valid_weeks
from demandlab.sources.tables import ACTUAL_SALES, stream_location
from demandlab.streaming.common import BATCH_BYTES, run_available, stream_home

SILENT_WEEKS = 8


def seen_weeks(sales: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Week ordinals with a row, per series: on a stream a state no larger than the calendar."""
    dated = valid_weeks(sales).select(*keys, week_index("yearweek").alias("_i"))
    return dated.groupBy(*keys).agg(F.collect_set("_i").alias("weeks"))


def silences(seen: DataFrame, keys: Sequence[str] = DEMAND_KEYS, least: int = SILENT_WEEKS) -> DataFrame:
    """Runs of ``least`` or more weeks without a row, up to the last week of any series."""
    last = seen.select(F.max(F.array_max("weeks"))).scalar()
    ordered = seen.select(*keys, F.array_sort("weeks").alias("weeks"), last.alias("last"))
    weeks = F.posexplode("weeks").alias("at", "week")
    rows = ordered.select(*keys, "weeks", "last", weeks).withColumn("resumed", F.get("weeks", F.col("at") + 1))
    silent = F.coalesce("resumed", F.col("last") + 1) - F.col("week") - 1
    return rows.where(silent >= least).select(
        *keys, yearweek_of_index("week").alias("last_week"), silent.cast("int").alias("silent_weeks"), yearweek_of_index("resumed").alias("resumed_week")
    )


def current_weeks(updates: DataFrame, keys: Sequence[str] = DEMAND_KEYS) -> DataFrame:
    """Each series' weeks as its latest batch left them."""
    return updates.groupBy(*keys).agg(F.max_by("weeks", "batch_id").alias("weeks"))


def run_silence_alerts(spark: SparkSession, source: str, home: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Follow ``source`` and report all silences after every batch; returns the latest report.

    A batch updates the weeks of the series it holds, then writes the report as it stands, so a
    silence is known while sales still arrive, and a late row mends it with its own batch.  A
    batch that runs again after a stop replaces what it wrote.
    """
    stream = spark.readStream.schema(ACTUAL_SALES).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    updates, alerts = f"{home}/weeks", f"{home}/alerts"
    schema = seen_weeks(spark.createDataFrame([], ACTUAL_SALES)).schema.add("batch_id", "long")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        so_far = batch.sparkSession.read.schema(schema).parquet(updates).where(F.col("batch_id") <= batch_id)
        silences(current_weeks(so_far)).write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    query = (
        seen_weeks(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    reports = spark.read.parquet(alerts)
    newest = reports.select(F.max("batch_id")).scalar()
    return reports.where(F.col("batch_id") == newest).drop("batch_id")


def series_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    source = stream_location(root, "actual_sales")
    return run_silence_alerts(spark, source, stream_home(spark, "silence_alerts", source))


# Reference SQL (DuckDB dialect, tables as views under their names); used by the tests.
SERIES_SILENCE_ALERTS_SQL = """
WITH weeks AS (
  SELECT DISTINCT regionseg1, productseg2, regionseg2, regionseg3, productseg3, yearweek,
         date_diff('day', DATE '1970-01-05', make_date(yearweek // 100, 1, 4)
           - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)) // 7 + yearweek % 100 - 1 AS i
  FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), following AS (
  SELECT *, lead(yearweek) OVER w AS resumed_week, lead(i) OVER w AS next_i, max(i) OVER () AS last_i FROM weeks
  WINDOW w AS (PARTITION BY regionseg1, productseg2, regionseg2, regionseg3, productseg3 ORDER BY i)
)
SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, yearweek AS last_week,
       CAST(coalesce(next_i, last_i + 1) - i - 1 AS INTEGER) AS silent_weeks, resumed_week
FROM following WHERE coalesce(next_i, last_i + 1) - i - 1 >= 8
"""
