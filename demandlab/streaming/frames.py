"""Camera frames arriving as files, scored by the saved digit model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.operators import images as im
from demandlab.plans.images import load_model
from demandlab.sources.tables import read_table, stream_location
from demandlab.streaming.common import BATCH_BYTES, run_available, stream_home

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)
CAPTURE_THRESHOLD = 0.9


def score_frames(frames: DataFrame, model: PipelineModel) -> DataFrame:
    """Central crop -> gray -> 28 x 28 -> [0, 1] -> model; works on batch or stream."""
    decoded = im.decode_images(
        frames, with_features=True, crop=True, keep=("path", "captured_at")
    ).select("file_id", "path", "captured_at", "features", "crop")
    return im.score(model, decoded).select(
        "file_id", "path", "captured_at", "crop", "predicted", "probability"
    )


def frame_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(FRAME_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
        .where(F.col("path").startswith("frames/"))
    )


def run_scoring(spark: SparkSession, source: str, model: PipelineModel, home: str) -> DataFrame:
    """Append every scored frame to a Parquet table (exactly-once file sink)."""
    scored = score_frames(frame_stream(spark, source), model).select(
        "file_id", "path", "captured_at", "predicted", "probability"
    )
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{home}/scored")
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(f"{home}/scored")


def run_capture(
    spark: SparkSession, source: str, model: PipelineModel, home: str,
    threshold: float = CAPTURE_THRESHOLD,
) -> DataFrame:
    """Save the crop of every frame scored at or above ``threshold`` with its class."""
    captured = (
        score_frames(frame_stream(spark, source), model)
        .where(F.col("probability") >= threshold)
        .select("file_id", "predicted", "probability", "crop")
    )
    query = (
        captured.writeStream.format("parquet")
        .option("path", f"{home}/captured")
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(f"{home}/captured")


def label_accuracy(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Frames scored and scored correctly per class given by hand."""
    known = labels.where(F.col("class").isNotNull()).select("file_id", "class")
    right = F.count_if(F.col("predicted") == F.col("class"))
    return (
        scored.join(known, "file_id")
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("frames"), right.alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("frames"))
    )


def run_label_matches(spark: SparkSession, frames: str, labels: str, model: PipelineModel, home: str) -> DataFrame:
    """Join scored frames with the classes people give them, whichever arrives first.

    Both sides are kept until the other arrives; the state of a frame is its score, not its image.
    """
    scored = score_frames(frame_stream(spark, frames), model).select("file_id", "captured_at", "predicted", "probability")
    given = spark.readStream.schema("file_id long, class string").parquet(labels).where(F.col("class").isNotNull())
    matched = scored.join(given, "file_id").withColumn("correct", F.col("predicted") == F.col("class"))
    query = (
        matched.writeStream.format("parquet")
        .option("path", f"{home}/matched")
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(matched.schema).parquet(f"{home}/matched")


def frame_label_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every scored frame with the class given by hand, to collect errors for the next training."""
    model = load_model(spark, root)
    frames, labels = (stream_location(root, x) for x in ("image_files", "frame_labels"))
    return run_label_matches(spark, frames, labels, model, stream_home(spark, f"frame_matches/{model.uid}", frames))


def frame_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score all frames that arrived; a newly trained model starts a new table."""
    model = load_model(spark, root)
    source = stream_location(root, "image_files")
    return run_scoring(spark, source, model, stream_home(spark, f"frame_scoring/{model.uid}", source))


def frame_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    model = load_model(spark, root)
    source = stream_location(root, "image_files")
    return run_capture(spark, source, model, stream_home(spark, f"frame_capture/{model.uid}", source))


def frame_label_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return label_accuracy(frame_scoring_stream(spark, root), read_table(spark, root, "frame_labels"))
