"""Document fingerprints that survive edits.

A text is cut where its own characters say so, into pieces of about 24 characters.  Every
piece takes the same random walk: at each step it writes its current character and moves
on or stays, as a random function of the step and the character tells.  Pieces at a small
edit distance soon walk in step again, so edit distance becomes Hamming distance of what
they write.  Characters sampled from four parts of the walk form the bands of a piece, and
the smallest band hashes in each of 64 slots form the fingerprint.

Null texts count as empty, with a fingerprint of empty slots.  Equal texts have equal
fingerprints, and the likeness of two empty texts is 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 64
PIECE = 24
#: Steps of the walk sampled for each band; a walk still under way after them writes every further step.
BANDS = [(0, 2, 5, 9, 14), (20, 26, 33, 41), (50, 60, 71, 83), (96, 104, 112, 120)]
#: A prime, so that the pieces of a text that repeats itself start at different places of what it repeats.
LONGEST = 47


def _numbers(count: int, seed: int):
    import numpy as np

    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x):
    import numpy as np

    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def text_sketches(texts: list[str]) -> list[str]:
    """Fingerprints of whole texts: 64 slots of two hexadecimal digits each, ``--`` if empty.

    The pieces of all texts walk together, one step of all of them at a time.
    """
    import numpy as np

    coded = [x.encode("utf-32-le", "surrogatepass") for x in texts]
    ends = np.cumsum([len(x) // 4 for x in coded])
    chars = np.frombuffer(b"".join(coded), np.uint32).astype(np.uint64)
    n = len(chars)
    if not n:
        return ["--" * SLOTS] * len(texts)
    begins = np.r_[0, ends[:-1]]
    a, b, c = _numbers(3, 1)
    local = chars * a
    local[1:] += chars[:-1] * b
    local[2:] += chars[:-2] * c
    cuts = np.flatnonzero(_mixed(local) % np.uint64(PIECE) == 0)
    cuts = cuts[cuts - begins[np.searchsorted(ends, cuts, side="right")] >= 2] + 1  # told by three characters of one text
    starts = np.unique(np.r_[begins[begins < ends], cuts[cuts < n]])
    # Pieces without a cut for long are cut evenly.
    lengths = np.diff(np.r_[starts, n])
    parts = -(-lengths // LONGEST)
    starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.r_[starts[1:], n]
    at = starts.copy()
    steps = 20 * LONGEST
    turns = _numbers(steps, 2)
    places = _numbers(steps, 3)
    sampled = max(max(x) for x in BANDS)
    band_of = {s: i for i, x in enumerate(BANDS) for s in x}
    hashes = np.zeros((len(BANDS), len(at)), np.uint64)
    written = np.zeros((len(BANDS), len(at)), bool)
    live = np.arange(len(at))
    here, last = at, stop
    for step in range(steps):
        char = chars[here] + np.uint64(1)
        if (band := band_of.get(step, len(BANDS) - 1 if step > sampled else None)) is not None:
            hashes[band, live] += _mixed(char * places[step])
            written[band, live] = True
        here = here + ((char * turns[step]) >> np.uint64(63)).astype(np.int64)
        going = here < last
        if not going.all():
            live, here, last = live[going], here[going], last[going]
        if not len(live):
            break
    salt = _numbers(len(BANDS), 4)[:, None]
    found = _mixed(_mixed(hashes + salt))[written]
    text = np.broadcast_to(np.searchsorted(ends, starts, side="right"), written.shape)[written]
    none = np.iinfo(np.uint64).max
    slots = np.full(len(texts) * SLOTS, none)
    np.minimum.at(slots, text * SLOTS + (found % np.uint64(SLOTS)).astype(np.int64), found // np.uint64(SLOTS))
    digits = np.array([f"{i:02x}".encode() for i in range(256)] + [b"--"])
    said = digits[np.where(slots == none, np.uint64(256), slots & np.uint64(255)).astype(np.int64)].tobytes().decode()
    return [said[i : i + 2 * SLOTS] for i in range(0, len(said), 2 * SLOTS)]


def text_sketch(text: str | None) -> str:
    """Fingerprint of one whole text."""
    return text_sketches([text or ""])[0]


def sketch_likeness(a: str, b: str) -> float:
    """Share of the slots used by either fingerprint that agree, freed from chance agreement."""
    pairs = [(a[i : i + 2], b[i : i + 2]) for i in range(0, 2 * SLOTS, 2)]
    used = [x == y for x, y in pairs if x != "--" or y != "--"]
    if not used:
        return 1.0
    return max(0.0, (sum(used) / len(used) - 1 / 256) / (1 - 1 / 256))


def fingerprint_columns(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps text columns to new names.

    A text that stands in several columns or rows of a few hundred is fingerprinted once.
    """
    import pyarrow as pa

    rest = [x for x in docs.columns if x not in columns and x not in columns.values()]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [[x or "" for x in part.column(name).to_pylist()] for name in columns]
                distinct = list(dict.fromkeys(x for column in texts for x in column))
                sketch = dict(zip(distinct, text_sketches(distinct)))
                out = part.select(rest)
                for name, column in zip(columns.values(), texts):
                    out = out.append_column(name, pa.array([sketch[x] for x in column], pa.string()))
                yield out

    schema = docs.select(rest).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(run, schema)


def likeness(a: str, b: str):
    """Column: likeness (0 to 1) of two fingerprint columns."""
    slots = F.sequence(F.lit(1), F.lit(2 * SLOTS - 1), F.lit(2))
    cut = lambda col, i: F.substring(F.col(col), i, F.lit(2))
    used = F.filter(slots, lambda i: (cut(a, i) != "--") | (cut(b, i) != "--"))
    same = F.filter(used, lambda i: cut(a, i) == cut(b, i))
    share = F.size(same) / F.size(used)
    return F.when(F.size(used) == 0, 1.0).otherwise(F.greatest(F.lit(0.0), (share - 1 / 256) / (1 - 1 / 256)))


def near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5, rows: int = 3) -> DataFrame:
    """Links ``a, b, likeness`` of texts at least ``least`` alike, named by the smallest id with their fingerprint.

    ``rows`` slots form a band.  Every fingerprint is compared in full with the first of each
    of its bands, so a crowded band costs one comparison per text, not one per pair.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    distinct = fingerprint_columns(named, {"text": "mark"}).groupBy("mark").agg(F.min("doc_id").alias("id"))
    width = 2 * rows
    bands = F.array(*[F.concat(F.lit(f"{i}:"), F.substring("mark", 1 + i * width, width)) for i in range(SLOTS // rows)])
    banded = distinct.select("id", "mark", F.explode(bands).alias("band")).where(~F.col("band").endswith("--" * rows))
    firsts = banded.groupBy("band").agg(F.min(F.struct("id", "mark")).alias("first"))
    pairs = banded.join(firsts, "band").selectExpr("first.id AS a", "id AS b", "first.mark AS mark_a", "mark AS mark_b")
    near = pairs.where("a < b").distinct().withColumn("likeness", likeness("mark_a", "mark_b"))
    return near.where(F.col("likeness") >= least).select("a", "b", "likeness")
