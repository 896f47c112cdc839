"""Centered row windows and the clip/ratio helpers used around them.

All frames are centered ``ROWS`` frames: they count rows (not weeks) and shrink
at the ends of a series.  Several windows over the same keys and order are
planned by Catalyst as one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandlab.session import materialize


def half_width(size: int) -> int:
    """Half-width of a centered window; an even or non-positive size is an error."""
    if not isinstance(size, int) or size < 1 or size % 2 == 0:
        raise ValueError(f"window size must be a positive odd number of rows, got {size!r}")
    return (size - 1) // 2


def centered(keys: Sequence[str], order: Sequence[Column | str], size: int) -> WindowSpec:
    h = half_width(size)
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(-h, h)


def clamp_negative(x: Column) -> Column:
    """Negative values become 0; null stays null."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def clip_to_band(x: Column, lo: Column, hi: Column) -> Column:
    """Clip ``x`` to [lo, hi]; a null bound leaves ``x`` unchanged."""
    return F.when(x > hi, hi).when(x < lo, lo).otherwise(x)


def safe_ratio(num: Column, den: Column, default: float = 1.0) -> Column:
    """``num / den``; ``default`` when ``den`` is 0; null when an operand is null."""
    return F.when(den == 0, F.lit(default)).otherwise(num / den)


COPY_INDEX = "_copy_index"
COPY_WEIGHT = "_copies"


def split_by_copies(df: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Rows that have at most ``limit`` equal copies, and the others, which may have more.

    Copies are counted by a hash of the row, so tasks hold and send two numbers per different
    row instead of the row itself.  ``df`` is read again for each part.
    """
    row = F.xxhash64(*df.columns)
    counted = df.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_k"))
    often = materialize(counted.where(F.col("_k") > limit).select("_row"), "repeated-rows")
    marked = df.withColumn("_row", row)
    few, many = (marked.join(often, "_row", how).drop("_row") for how in ("left_anti", "left_semi"))
    return few, many


def compress_copies(df: DataFrame, halo: int) -> DataFrame:
    """Collapse long runs of identical rows before centered row windows.

    A chain of centered row windows whose half-widths add up to ``halo`` only
    looks ``halo`` rows away, so in a run of ``k > 2 * halo + 1`` identical
    rows every row further than ``halo`` from both ends gets the same values.
    Only rows with more copies than that are grouped, with a partial (map-side) aggregate; each run
    keeps at most ``2 * halo + 1`` copies, numbered by ``_copy_index``, and the
    middle copy carries the weight of all the interior rows it stands for
    (``_copies``).  Windows must order ties by ``_copy_index`` so the middle
    copy sits in the middle of its run.  :func:`expand_copies` restores every
    row afterwards, so results are exact while a group of copies holding a
    large share of the table no longer lands in one window task.
    """
    cap = 2 * halo + 1
    few, many = split_by_copies(df, cap)
    counted = many.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    kept = F.least(F.col("_k"), F.lit(cap))
    fanned = counted.select("*", F.explode(F.sequence(F.lit(0), (kept - 1).cast("int"))).alias(COPY_INDEX))
    weight = F.when(
        (F.col("_k") > cap) & (F.col(COPY_INDEX) == halo), F.col("_k") - cap + 1
    ).otherwise(F.lit(1))
    compressed = fanned.withColumn(COPY_WEIGHT, weight.cast("long")).drop("_k")
    return few.withColumns({COPY_INDEX: F.lit(0), COPY_WEIGHT: F.lit(1).cast("long")}).unionByName(compressed)


CHUNK = 1 << 16


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat every row by the count in column ``times`` and drop that column.

    Rows with a higher count are cut into chunks of at most ``CHUNK`` copies, which are dealt
    over all tasks before the copies are written; other rows stay where they are.  ``df`` is
    read twice, so it should be a stored table.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = df.where(F.col(times) == 1).drop(times)
    chunks = F.floor((F.col(times) - 1) / CHUNK)
    chunked = df.where(F.col(times) > 1).select("*", F.explode(F.sequence(F.lit(0).cast("long"), chunks)).alias("_chunk"))
    dealt = chunked.repartition(tasks, *chunked.columns)
    size = F.least(F.lit(CHUNK).cast("long"), F.col(times) - F.col("_chunk") * CHUNK)
    copies = dealt.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_n")).drop("_n", "_chunk", times)
    return once.unionByName(copies)


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat every row ``_copies`` times and drop the bookkeeping columns.

    The compressed rows are stored first, so the windows that produced ``df`` run once and
    many tasks write the copies of a long run.
    """
    return expand_stored(materialize(df, "compressed-rows"))


def expand_stored(df: DataFrame) -> DataFrame:
    """:func:`expand_copies` for compressed rows that are stored already."""
    return repeat_rows(df, COPY_WEIGHT).drop(COPY_INDEX)
