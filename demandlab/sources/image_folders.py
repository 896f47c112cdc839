"""Labeled image folders on disk, read with Spark's image data source.

``<root>/<class>/<file>``: one row per decodable image; files that do not
decode are dropped by the source (``dropInvalid``) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labeled_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """(path, class, height, width, channels, data) per readable image under ``root``.

    ``data`` holds the pixels as Spark's image source stores them: row-major,
    one byte per channel, BGR order for color images.
    """
    base = root.rstrip("/")
    images = (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("recursiveFileLookup", True)
        .load(base)
    )
    origin = F.col("image.origin")
    return images.select(
        origin.alias("path"),
        F.regexp_extract(origin, r"/([^/]+)/[^/]+$", 1).alias("class"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    )
