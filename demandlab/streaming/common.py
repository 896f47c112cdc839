"""Shared helpers for the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandlab.session import output_dir


#: Input read by one micro-batch, in bytes; many small files share a batch.
BATCH_BYTES = 8 << 30


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder holding a job's checkpoint and output for one source path.

    Keyed by the source path, so pointing a job at another source starts a new
    stream instead of mixing state.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark)}/streams/{job}/{tag}"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
