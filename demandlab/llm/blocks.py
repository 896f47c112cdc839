"""Documents packed into blocks, and questions that blocks ask shards of a hash space.

A block holds whole documents of about a megabyte in one compressed row, so work on all
documents of a block is a few array operations.  To compare passages over the corpus, a
block sends each shard one message about the hashes that belong to it, with every hash
once.  However often a passage occurs, a shard hears of it once per block, so common
passages don't overload a task.  The answers go back to the block that asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.session import materialize

BLOCK_BYTES = 1 << 20


def packed(*arrays, level: int = 1) -> bytes:
    """Compress arrays into one message; a higher level takes longer and less space."""
    import io

    import numpy as np
    import zstandard

    out = io.BytesIO()
    for x in arrays:
        np.save(out, x, allow_pickle=False)
    return zstandard.ZstdCompressor(level=level).compress(out.getvalue())


def unpacked(message: bytes, count: int) -> list:
    import io

    import numpy as np
    import zstandard

    data = io.BytesIO(zstandard.ZstdDecompressor().decompress(message))
    return [np.load(data, allow_pickle=False) for _ in range(count)]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Store the documents as blocks ``block, ids, sizes, data, rest``; null texts have size 0.

    ``rest`` holds each document's columns named in ``keep``.
    """
    import pyarrow as pa
    import zstandard

    cut = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.struct(*[docs[f"`{x}`"] for x in keep] or [F.lit(True)]).alias("rest"),
    )
    schema = T.StructType().add("block", "string").add("ids", T.ArrayType(T.LongType())).add("sizes", T.ArrayType(T.LongType()))
    schema = schema.add("data", "binary").add("rest", T.ArrayType(cut.schema["rest"].dataType))

    def pack(batches):
        rows, size = [], 0
        for batch in batches:
            kind = batch.schema.field("rest").type
            for id_, text, rest in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows.append((id_, (text or "").encode(), rest))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES or len(rows) >= 20_000:
                    yield block(rows, kind)
                    rows, size = [], 0
        if rows:
            yield block(rows, kind)

    def block(rows, kind):
        ids, texts, rest = zip(*rows)
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
        columns = [
            pa.array([uuid.uuid4().hex]),
            pa.array([ids], pa.list_(pa.int64())),
            pa.array([[len(x) for x in texts]], pa.list_(pa.int64())),
            pa.array([data], pa.binary()),
            pa.array([rest], pa.list_(kind)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "ids", "sizes", "data", "rest"])

    return materialize(cut.mapInArrow(pack, schema), "document-blocks")


def text_slices(batch, column: str, size: int = BLOCK_BYTES, rows: int = 256):
    """A record batch in slices of at most ``rows`` rows that end once their texts hold ``size`` bytes."""
    import numpy as np
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start = 0
    while start < batch.num_rows:
        filled = np.cumsum(lengths[start : start + rows])
        count = min(int(np.searchsorted(filled, size)) + 1, len(filled))
        yield batch.slice(start, count)
        start += count


def shard_count(blocks: DataFrame) -> int:
    """Shards for a corpus: two for every shuffle partition, and more as blocks become many."""
    return max(2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 16)


def block_text(row: dict) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(row["data"])


def each_block(blocks: DataFrame, work: Callable[[dict], Iterator], schema: str) -> DataFrame:
    """Apply ``work`` to every block row; it yields record batches of the given schema."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(batch.slice(i, 1).to_pylist()[0])

    return blocks.mapInArrow(run, schema)


def ask_shards(blocks: DataFrame, send: Callable[[dict], Iterator], answer: Callable[[list], Iterator], name: str) -> DataFrame:
    """Answers ``block, answers`` (shard and message) to the messages of all blocks.

    ``send`` yields (shard, message) for a block; ``answer`` takes all messages to one
    shard and yields an answer or None for each, in order.
    """
    import pandas as pd
    import pyarrow as pa

    def ask(row):
        sent = list(send(row))
        if sent:
            shards, messages = zip(*sent)
            columns = [pa.array(shards, pa.int32()), pa.array([row["block"]] * len(sent)), pa.array(messages, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "message"])

    def reply(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        out = group[["block", "shard"]].assign(message=list(answer(group["message"].tolist())))
        return out[out["message"].notna()]

    asked = each_block(blocks, ask, "shard int, block string, message binary")
    replies = asked.groupBy("shard").applyInPandas(reply, "block string, shard int, message binary")
    kept = materialize(replies, name)
    return kept.groupBy("block").agg(F.collect_list(F.struct("shard", "message")).alias("answers"))


# Hashes of runs of symbols (bytes), the same wherever a run stands.


def _powers(base: int, count: int):
    import numpy as np

    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class RunHasher:
    """64-bit hashes of byte ranges of one array, by prefix sums of a random polynomial."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data, seed: int = 7):
        import numpy as np

        table = np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _powers(self.BASE, len(data)), out=self.sums[1:])
        self.back = _powers(pow(self.BASE, -1, 1 << 64), len(data) + 1)

    def ranges(self, starts, stops):
        return self._mixed((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def runs(self, size: int):
        """Hashes of all ranges of ``size`` bytes, in order."""
        return self._mixed((self.sums[size:] - self.sums[:-size]) * self.back[:-size])

    @staticmethod
    def _mixed(h):
        import numpy as np

        h ^= h >> np.uint64(33)
        h *= np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        h ^= h >> np.uint64(33)
        return h


def window_minima(hashes, width: int):
    """For each run of ``width`` hashes the place of its smallest one (by 32 bits, then leftmost)."""
    import numpy as np

    low = np.uint64(0xFFFFFFFF)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return (best & low).astype(np.int64)


def by_shard(hashes, shards: int):
    """Order of the hashes by shard and value, and the shard borders in it."""
    import numpy as np

    shard = (hashes >> np.uint64(40)) % np.uint64(shards)
    order = np.lexsort((hashes, shard))
    return order, np.searchsorted(shard[order], np.arange(shards + 1).astype(np.uint64))


def recurring(messages: list[bytes]) -> Iterator[bytes]:
    """Answer hash lists by a bit per hash: whether it also lies in another list or is marked as repeated."""
    import numpy as np

    lists = [unpacked(x, 2) for x in messages]
    all_, repeated = (np.concatenate(x) for x in zip(*lists))
    order = np.argsort(all_, kind="stable")
    same = all_[order][1:] == all_[order][:-1]
    hit = np.r_[False, same] | np.r_[same, False]
    out = repeated.copy()
    out[order] |= hit
    at = 0
    for hashes, _ in lists:
        yield np.packbits(out[at : at + len(hashes)]).tobytes()
        at += len(hashes)


def send_recurring(hashes, shards: int) -> Iterator[tuple[int, bytes]]:
    """Messages that ask which of a block's hashes recur."""
    import numpy as np

    distinct, counts = np.unique(hashes, return_counts=True)
    order, borders = by_shard(distinct, shards)
    for shard in np.flatnonzero(np.diff(borders)):
        part = order[borders[shard] : borders[shard + 1]]
        yield int(shard), packed(distinct[part], counts[part] > 1)


def read_recurring(hashes, shards: int, answers: list[dict]):
    """The hashes that recur, sorted, from the answers to ``send_recurring``."""
    import numpy as np

    distinct = np.unique(hashes)
    order, borders = by_shard(distinct, shards)
    hit = np.zeros(len(distinct), bool)
    for x in answers or []:
        part = order[borders[x["shard"]] : borders[x["shard"] + 1]]
        hit[part] = np.unpackbits(np.frombuffer(x["message"], np.uint8), count=len(part)).astype(bool)
    return distinct[hit]
