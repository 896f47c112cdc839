"""Consecutive 1-based numbering of rows in a sort order, without a global window.

``row_number()`` over an un-partitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each partition counts
its own rows, and only that per-partition count table (one row per partition,
so its size is bounded by the partition count, not the data) is combined and
broadcast to give every partition its starting offset.  The sorted rows, with
their partition and position columns, are written once to the shared
checkpoint folder first, so the counts and the numbers come from the same
stored values even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize


def _sorted_rows(df: DataFrame, order_col: str) -> DataFrame:
    """The rows written in order, with their partition and place."""
    ordered = (
        df.orderBy(F.col(order_col).asc_nulls_first())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return materialize(ordered, "numbered")


def number_rows(df: DataFrame, order_col: str, out_col: str = "_rank") -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ascending ``order_col`` order."""
    stable = _sorted_rows(df, order_col)
    counts = stable.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (
        stable.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(out_col, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_pid", "_mid", "_offset", "_first")
    )


def running_totals(df: DataFrame, order_col: str, value_col: str, rank_col: str, sum_col: str) -> DataFrame:
    """Add each row's 1-based position and the sum of ``value_col`` up to it, in ascending ``order_col`` order."""
    stable = _sorted_rows(df, order_col)
    parts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"_before{x}") for x in ("_n", "_total")])
    inside = Window.partitionBy("_pid").orderBy("_mid")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        stable.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_before_n") + F.row_number().over(inside))
        .withColumn(sum_col, F.col("_before_total") + F.sum(value_col).over(upto))
        .drop("_pid", "_mid", "_before_n", "_before_total")
    )
