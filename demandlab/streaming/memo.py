"""Memo changes arriving as a stream, merged into the memo table by id.

Each micro-batch adds what it does to each id (last update, last delete) and its new texts
to two small tables.  Merging them gives the same rows in any order and any number of
times, so changes may arrive late, in any file order, and a batch may be replayed after a
failure.  New ids are numbered when the snapshot is read, in change-id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlab.operators import changes as ch
from demandlab.sources.tables import read_table, stream_location
from demandlab.streaming.common import BATCH_BYTES, read_parquet_or_none, run_available, stream_home

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)


def add_batch(home: str, batch: DataFrame) -> None:
    """Add one batch of changes to the stored ones."""
    ch.inserted_texts(batch).write.mode("append").parquet(f"{home}/inserted")
    ch.changes_per_id(batch).write.mode("append").parquet(f"{home}/changed")


def snapshot(spark: SparkSession, start: DataFrame, home: str) -> DataFrame:
    """The memo table after all changes stored so far."""
    changed = read_parquet_or_none(spark, f"{home}/changed")
    if changed is None:
        return start.select("idx", "text")
    inserts = spark.read.parquet(f"{home}/inserted").dropDuplicates(["change_id"])
    return ch.next_snapshot(start, ch.number_inserts(start, inserts), ch.merge_per_id(changed))


def run_change_stream(
    spark: SparkSession, start: DataFrame, source: str, home: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Merge every available change file; return the latest snapshot."""
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: add_batch(home, batch))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return snapshot(spark, start, home)


def memo_change_stream(spark: SparkSession, root: str) -> DataFrame:
    source = stream_location(root, "post_changes")
    home = stream_home(spark, "memo_changes_by_id", source)
    return run_change_stream(spark, read_table(spark, root, "posts"), source, home)
