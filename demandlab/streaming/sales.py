"""Running weekly totals over sales arriving as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.sources.tables import ACTUAL_SALES, stream_location
from demandlab.streaming.common import BATCH_BYTES, run_available, stream_home

TOTAL_KEYS = ["regionseg1", "productseg2", "yearweek"]


def weekly_totals(sales: DataFrame) -> DataFrame:
    """qty_total (null when all qty are null) and row count per region, group and week."""
    return sales.groupBy(*TOTAL_KEYS).agg(
        F.sum("qty").alias("qty_total"), F.count(F.lit(1)).alias("n_rows")
    )


def latest_totals(updates: DataFrame) -> DataFrame:
    """Current totals: per key, the row of the latest batch that updated it."""
    picked = updates.groupBy(*TOTAL_KEYS).agg(
        F.max_by(F.struct("qty_total", "n_rows"), "batch_id").alias("_t")
    )
    return picked.select(*TOTAL_KEYS, "_t.qty_total", "_t.n_rows")


def run_weekly_totals(
    spark: SparkSession, source: str, home: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream ``source`` files into running totals and return the current totals.

    No watermark: late rows for old weeks must still be added, so the state
    keeps one small row per (region, group, week).  Each micro-batch's updated
    totals are written under ``batch_id=<n>``, replacing a replayed batch.
    """
    stream = (
        spark.readStream.schema(ACTUAL_SALES)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )
    out = f"{home}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        weekly_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_totals(spark.read.parquet(out))


def sales_stream_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    source = stream_location(root, "actual_sales")
    return run_weekly_totals(spark, source, stream_home(spark, "sales_weekly_totals", source))
