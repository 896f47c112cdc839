"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's shingles are hashed with XXH64; a fingerprint bit is set if it is set in
over half of the hashes.  Two fingerprints link when few bits differ.

Candidate search is exact.  The 64 bits are cut into one block more than the allowed
distance, so linked fingerprints agree on at least one block, hence also on the distance
of that block to any vantage point.  The distances to a few vantage points name the shard,
once per block.  In a shard a vantage-point tree splits the fingerprints by whole Hamming
distance; points near the split visit both sides, all others are pruned by the triangle
inequality.  A shard returns links that join what it found, not all its pairs.

Equal fingerprints are one point, so copies are never paired.  Components are found by
passing the smallest id along links until nothing changes.

Null and empty texts have fingerprint zero and are linked like any other; repeated rows
share their component; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.session import materialize

BITS = 64


def text_fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a whole text over its lower-cased words (A-Z only)."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: only A-Z change, ASCII white space splits
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxh64_intdigest(b" ".join(words), seed)
    line = b" ".join(words)
    space = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(space[: len(words) - words_per_shingle] + 1).tolist()]
    ends = [*space[words_per_shingle - 1 :].tolist(), len(line)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array(
            [xxh64_intdigest(line[a:b], seed) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])],
            np.uint64,
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * counts > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, text_key, bits`` with a hash of the text and the fingerprint as a signed long."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            bits = [text_fingerprint(x, words_per_shingle) for x in batch.column(2).to_pylist()]
            signed = [x - (1 << 64) if x >> 63 else x for x in bits]
            columns = [batch.column(0), batch.column(1), pa.array(signed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "bits"])

    cut = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), text_col)
    return cut.mapInArrow(run, "doc_id long, text_key long, bits long")


def tree_links(points, radius: int, leaf: int = 256):
    """Index pairs that join each point to the first of its group; groups are linked within ``radius``.

    A vantage-point tree over distinct 64-bit points: each node splits by the distance to
    its first point, and only points within ``radius`` of the border are compared across.
    """
    import numpy as np

    root = list(range(len(points)))

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(a, b):
        for i, j in zip(a.tolist(), b.tolist()):
            x, y = top(i), top(j)
            if x != y:
                root[max(x, y)] = min(x, y)

    def block(a, b):
        for at in range(0, len(a), leaf):
            part = a[at : at + leaf]
            i, j = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[b][None, :]) <= radius)
            keep = part[i] != b[j]
            join(part[i][keep], b[j][keep])

    stack = [(np.arange(len(points)), None)]
    while stack:
        a, b = stack.pop()
        both = a if b is None else b
        if len(a) == 0 or len(both) == 0:
            continue
        if min(len(a), len(both)) <= leaf:
            block(*((a, both) if len(a) <= len(both) else (both, a)))
            continue
        vantage = points[a[0]]
        near_a = np.bitwise_count(points[a] ^ vantage).astype(np.int64)
        near_b = near_a if b is None else np.bitwise_count(points[both] ^ vantage).astype(np.int64)
        cut = int(np.median(near_a))
        inner, outer = near_a <= cut, near_a > cut
        if not outer.any() or (b is None and not inner.any()):
            cut -= 1
            inner, outer = near_a <= cut, near_a > cut
        if b is None:
            stack += [(a[inner], None), (a[outer], None)]
            stack.append((a[inner & (near_a > cut - radius)], a[outer & (near_a <= cut + radius)]))
        else:
            reach = [(a[inner], both[near_b <= cut + radius]), (a[outer], both[near_b > cut - radius])]
            if any(len(x) == len(a) and len(y) == len(both) for x, y in reach):
                block(a, both)  # no vantage point tells these apart
            else:
                stack += reach
    return [(i, top(i)) for i in range(len(points)) if root[i] != i]


def linked_fingerprints(
    distinct: DataFrame, max_bits: int = 3, vantage_points: int = 16, points_per_task: int = 20_000
) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``bits``) at most ``max_bits`` apart.

    A link may stand for a chain of near fingerprints; not every pair is listed.
    """
    import numpy as np
    import pandas as pd

    blocks = max_bits + 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # The vantage points of a block are spread over its bits, so distances tell most values apart.
    points = []
    for a, b in zip(cuts, cuts[1:]):
        points.append([((1 << min(b, a + 1 + i * (b - a) // vantage_points)) - (1 << a)) for i in range(vantage_points)])
    near = []
    for mask, vantages in zip(signed, points):
        seen = F.col("bits").bitwiseAND(F.lit(mask))
        near.append(F.xxhash64(F.lit(mask), *[F.bit_count(seen.bitwiseXOR(F.lit(v - (1 << 64) if v >> 63 else v))) for v in vantages]))
    shards = distinct.select("bits", F.explode(F.array(*near)).alias("shard"))

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        bits = batch["bits"].to_numpy()
        links = []
        order = np.argsort(batch["shard"].to_numpy(), kind="stable")
        keys = batch["shard"].to_numpy()[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(keys)]):
            if b - a > 1:
                own = bits[order[a:b]]
                links += [(own[i], own[j]) for i, j in tree_links(own.view(np.uint64), max_bits)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    tasks = max(64, distinct.count() * blocks // points_per_task)
    return shards.withColumn("task", F.pmod("shard", F.lit(tasks))).groupBy("task").applyInPandas(search, "a long, b long")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component``: the smallest ``label`` that each of ``nodes`` (node, label) reaches over links.

    Labels must be distinct.  Only linked nodes take part in the rounds.  In a round each
    node takes the smallest label among its neighbours and then the one that the owner of
    that label has taken itself, so long chains shorten by half each time.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    linked = both.select(F.col("a").alias("node")).distinct()
    state = nodes.join(linked, "node", "left_semi").select("node", F.col("label").alias("own"), "label")
    state = materialize(state, "labels")
    while True:
        heard = both.join(state, both["b"] == state["node"]).groupBy("a").agg(F.min("label").alias("heard"))
        near = materialize(
            state.join(heard, state["node"] == heard["a"]).select(
                "node", "own", F.least("label", "heard").alias("near"), F.col("label").alias("before")
            ),
            "labels",
        )
        owners = near.select(F.col("own").alias("near"), F.col("near").alias("far"))
        after = materialize(
            near.join(owners, "near").select(
                "node", "own", F.col("far").alias("label"), (F.col("far") < F.col("before")).alias("moved")
            ),
            "labels",
        )
        state = after.select("node", "own", "label")
        if after.where("moved").limit(1).count() == 0:
            break
    return nodes.join(state.select("node", F.col("label").alias("low")), "node", "left").select(
        "node", F.coalesce("low", "label").alias("component")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    points = marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    label = F.struct("doc_id", "bits").alias("label")  # distinct even if ids repeat
    nodes = materialize(points.select(F.col("bits").alias("node"), label), "distinct-fingerprints")
    links = linked_fingerprints(nodes.select(F.col("node").alias("bits")), max_bits)
    found = components(nodes, links)
    return marks.join(found, marks["bits"] == found["node"]).select(
        "doc_id",
        "text_key",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
        F.col("component.bits").alias("component_bits"),
    )


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: the one with the smallest id of each group stays."""
    groups = near_duplicates(docs, **options).groupBy("component_id", "component_bits")
    first = groups.agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed["__key"] == first["text_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "__key"]).drop("__key")
