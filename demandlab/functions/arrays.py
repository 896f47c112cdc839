"""Array column helpers for scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """0-based index of the first largest element."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def class_name(index: Column, names: list[str]) -> Column:
    """Class name at ``index`` (0-based) of ``names``; null when out of range."""
    return F.get(F.array(*[F.lit(n) for n in names]), index)
