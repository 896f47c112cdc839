"""Fetches and failures of open-data payloads per hour, as the payloads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.sources import payloads as pl
from demandlab.sources.tables import stream_location
from demandlab.streaming.common import BATCH_BYTES, run_available, stream_home

PAYLOADS = "payload_id long, folder string, url string, data_type string, file_name string, fetched_at timestamp, body binary"


def hourly_counts(payloads: DataFrame) -> DataFrame:
    """Fetches and failures per UTC hour and folder."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    judged = pl.payload_status(payloads, keep=("folder", "fetched_at"))
    return judged.groupBy(hour.alias("hour"), "folder").agg(
        F.count("*").alias("fetches"), F.count_if(F.col("status").isin("failed", "empty")).alias("failures")
    )


def run_hourly_counts(spark: SparkSession, source: str, home: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Follow ``source`` and add up its payloads per hour and folder.

    Every batch writes its own counts, replacing them if it runs again, and the counts of all
    batches add up.  So no state is kept, and a payload counts however late it comes.
    """
    stream = spark.readStream.schema(PAYLOADS).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    out = f"{home}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_counts(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(query)
    totals = spark.read.parquet(out).groupBy("hour", "folder").agg(F.sum("fetches").alias("fetches"), F.sum("failures").alias("failures"))
    return totals.withColumn("failure_rate", F.col("failures") / F.col("fetches"))


def fetch_failures_hourly(spark: SparkSession, root: str) -> DataFrame:
    source = stream_location(root, "payloads")
    return run_hourly_counts(spark, source, stream_home(spark, "fetches_hourly", source))
