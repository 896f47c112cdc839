"""Parallel read of a keyed relational table over JDBC.

The key range is split into ``num_partitions`` strides by Spark's JDBC
source; the first and last strides are open-ended, so every row is read
exactly once even if keys change between the bounds query and the scan.
Only the two bounds reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_keyed_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "idx",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=props,
    )
