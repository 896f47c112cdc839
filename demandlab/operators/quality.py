"""Small data-quality aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: all rows and the rows that satisfy ``predicate`` (one pass, no filter job)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(predicate).alias("kept"))
