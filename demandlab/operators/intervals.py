"""Intervals of whole time steps per key: runs of steps, and which intervals share one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs(steps: DataFrame, keys: Sequence[str], at: str, start: str, end: str) -> DataFrame:
    """Merge distinct steps of a key into runs of consecutive ones, as long as possible."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(at))
    marked = steps.select(*keys, at).distinct().withColumn("_run", F.col(at) - place)
    return marked.groupBy(*keys, "_run").agg(F.min(at).alias(start), F.max(at).alias(end)).drop("_run")


def gaps(steps: DataFrame, keys: Sequence[str], at: str, present: str, start: str, end: str) -> DataFrame:
    """Runs of steps without a row where ``present`` holds, between the first and the last step of each key."""
    marked = steps.groupBy(*keys, at).agg(F.max(present).alias("_present"))
    whole = Window.partitionBy(*keys)
    # The steps just outside the range close the runs at both ends.
    edges = marked.select(*keys, at, "_present", F.min(at).over(whole).alias("_first"), F.max(at).over(whole).alias("_last"))
    here = F.when(F.col("_present"), F.array(F.col(at))).otherwise(F.array().cast("array<int>"))
    before = F.when(F.col(at) == F.col("_first"), F.array(F.col(at) - 1)).otherwise(F.array().cast("array<int>"))
    after = F.when(F.col(at) == F.col("_last"), F.array(F.col(at) + 1)).otherwise(F.array().cast("array<int>"))
    borders = edges.select(*keys, F.explode(F.concat(before, here, after)).alias("_border"))
    following = F.lead("_border").over(Window.partitionBy(*keys).orderBy("_border"))
    return (
        borders.withColumn("_next", following)
        .where(F.col("_next") - F.col("_border") > 1)
        .select(*keys, (F.col("_border") + 1).alias(start), (F.col("_next") - 1).alias(end))
    )


def overlaps(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ends: tuple[str, str], right_ends: tuple[str, str], width: int = 26
) -> DataFrame:
    """Pairs of a left and a right interval of the same keys that share a step, each once, and ``steps``, how many.

    Intervals meet in the stretches of ``width`` steps that they touch.  A pair counts only in the
    stretch where its common part starts, so long intervals give no repeated pairs.
    """
    keys = list(keys)

    def dealt(df: DataFrame, ends: tuple[str, str]) -> DataFrame:
        first, last = (F.floor(F.col(x) / width) for x in ends)
        return df.withColumn("_stretch", F.explode(F.sequence(first, last)))

    low = F.greatest(left_ends[0], right_ends[0])
    high = F.least(left_ends[1], right_ends[1])
    both = dealt(left, left_ends).join(dealt(right, right_ends), [*keys, "_stretch"])
    return both.where((low <= high) & (F.floor(low / width) == F.col("_stretch"))).withColumn("steps", high - low + 1).drop("_stretch")
