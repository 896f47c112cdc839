"""Balanced shards by sampled splitters.

Records are put into a key order in which equal texts lie together.  A size-weighted
sample of the keys gives quantile boundaries, the boundaries cut the order into small
ranges, ranges that turn out overfull are subdivided, and the exact sizes of all ranges
place every record at its cumulated size.  Shard ``s`` holds the records whose middle
byte lies in the ``s``-th equal part of all bytes, so shard sizes differ by less than
one record at each border.

Null texts count as empty (one byte with their separator); repeated rows are separate
records; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize

_HASH_SPAN = float(2**64)


def _splitters(records: DataFrame, total: int, ranges: int, samples: int) -> list[int]:
    """Quantile boundaries of the keys, from a sample drawn in proportion to record size."""
    drawn = records.where(F.rand(11) < F.col("size") * F.lit(samples / max(total, 1)))
    row = drawn.agg(
        F.percentile_approx("k1", [i / ranges for i in range(1, ranges)], 100_000).alias("cuts")
    ).first()
    return sorted(set(row["cuts"] or []))


def shard_by_size(
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges_per_shard: int = 16,
    samples: int = 50_000,
) -> DataFrame:
    """Assign every record a shard of near equal bytes and a gapless slot in it.

    ``samples`` is the expected number of sampled keys; it only tunes how even the
    ranges of work are.  Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("k1"),
            F.xxhash64(F.col(id_col), text).alias("k2"),
        ),
        "shard-records",
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    cuts = _splitters(records, total, ranges, samples)
    ranged = records.withColumn("range", bucket("k1", cuts))
    # A range over its fair share (many copies of one text, say) is cut evenly by the second key.
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    pieces = full.select("range", F.ceil(F.col("bytes") * ranges / F.lit(max(total, 1))).alias("pieces"))
    part = F.floor((F.col("k2") / F.lit(_HASH_SPAN) + 0.5) * F.col("pieces"))
    cut = ranged.join(F.broadcast(pieces), "range").withColumn(  # one row per range
        "piece", F.least(part, F.col("pieces") - 1)
    )
    sizes = cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(  # one row per piece: at most twice the number of ranges
        "range",
        "piece",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "piece").orderBy("k1", "k2", "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = materialize(
        cut.join(F.broadcast(starts), ["range", "piece"]).select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def bucket(key: str, cuts: list[int]):
    """Number of boundaries at or below the key, by a balanced tree of comparisons."""

    def tree(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col(key) < F.lit(cuts[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(cuts))
