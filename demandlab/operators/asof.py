"""As-of joins on integer time columns: what was known at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_known(
    facts: DataFrame, known: DataFrame, keys: Sequence[str], at: str, since: str, values: Sequence[str]
) -> DataFrame:
    """Add to each fact the ``since`` and ``values`` of the latest ``known`` row of its keys that is not after ``at``.

    ``known`` has one row per keys and ``since``; facts without an earlier row get nulls.

    Only the distinct times of a key are sorted with what was known, and the answer is joined
    back to the facts by key and time.  A key with very many facts is therefore never sorted by
    one task, and Spark may split or broadcast the join as for any other equi-join.
    """
    keys = list(keys)
    told = F.struct(since, *values)
    asked = facts.select(*keys, F.col(at).alias("_at")).distinct().withColumn("_told", F.lit(None))
    both = known.select(*keys, F.col(since).alias("_at"), told.alias("_told")).unionByName(asked)
    # At equal times the known row comes first, as it is not after the fact.
    past = Window.partitionBy(*keys).orderBy("_at", F.col("_told").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_known", F.last("_told", ignorenulls=True).over(past)).where(F.col("_told").isNull())
    answer = carried.select(*[F.col(k).alias(f"_{k}") for k in keys], "_at", "_known").where(F.col("_known").isNotNull())
    same = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.col(at) == F.col("_at")]
    return facts.join(answer, same, "left").select(*facts.columns, f"_known.{since}", *[f"_known.{v}" for v in values])
