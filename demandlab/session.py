"""Session-level helpers: where jobs keep checkpoints and result tables.

Jobs never invent machine-local folders.  Checkpoints and written result tables
live under the shared folder named by ``spark.checkpoint.dir`` (or an explicit
``demandlab.output.dir``), so that they survive the loss of an executor and are
visible to every node of a cluster.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "demandlab.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster; makes it the RDD checkpoint dir too.

    When nothing is configured and the session runs in local mode (one
    machine, so a local folder is shared by every task), a fresh folder is
    created for the session.  On a cluster an unset folder is an error.
    """
    path = _conf(spark, "spark.checkpoint.dir")
    sc = spark.sparkContext
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current
        if sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandlab-checkpoints-"))
            return sc.getCheckpointDir()
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession) -> str:
    """Root folder for result tables written by the jobs."""
    path = _conf(spark, OUTPUT_DIR_CONF)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/demandlab-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def write_table(
    df: DataFrame,
    spark: SparkSession,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the result table ``name`` and read that version.

    Earlier versions stay readable, so a result that another job still uses is never
    destroyed.  The version becomes current only after it is complete; a failed write
    leaves the table as it was.  Reading the written files also cuts the lineage.
    """
    version = uuid.uuid4().hex
    path = f"{table_path(spark, name)}/versions/{version}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    result = spark.read.schema(df.schema).parquet(path)  # a partitioned table without rows has no file to tell its columns
    published = spark.range(1).select(F.current_timestamp().alias("published"), F.lit(version).alias("version"), F.lit(df.schema.json()).alias("columns"))
    published.write.mode("append").parquet(f"{table_path(spark, name)}/published")
    return result.select(*df.columns)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The latest complete version of the result table ``name``."""
    path = table_path(spark, name)
    latest = spark.read.parquet(f"{path}/published").orderBy("published", ascending=False).first()
    columns = T.StructType.fromJson(json.loads(latest["columns"]))
    return spark.read.schema(columns).parquet(f"{path}/versions/{latest['version']}").select(*columns.names)


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location for a job that must not replace earlier output."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_dir(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java charsets such as MS949 in ``encode``/``decode`` and the CSV source."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once
    (a reliable RDD checkpoint recomputes its input to write it).  Each call
    uses a new folder, so concurrent or repeated runs never overwrite each other.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/demandlab-stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
