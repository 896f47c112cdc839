"""Which tokens of two tokenizers say the same: groups between the places where both end a token.

A byte range of a text gives a fragment: the tokens that end in it and the places where
tokens of both sides end together.  What lies before its first such place is open, as the
range before may hold more of that group; so is what lies after its last.  Joining two
fragments closes the group between them, and joining is associative, so the fragments of a
very long text are made in many tasks and joined in a tree.

Texts are cut for encoding only at single spaces between other characters, where neither
side can hold a token.  Aligned texts lie in blocks.  A block tells each pair of ids once,
with its number of documents, and gets back the pair's number in the whole corpus.

Texts that are null or empty have no tokens, nor have those that either side can't give back
byte for byte (a text with U+2581, for one).  Both sides read the text with a space before it.
Repeated rows are separate documents.  Null ids are kept.  An empty table gives an empty
result.  Other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm import blocks as B
from demandlab.llm.pieces import SPACE
from demandlab.session import materialize

BLOCK_BYTES = 1 << 20
#: Bytes of a text whose tokens form one fragment.
RANGE_BYTES = 1 << 16
FAN_IN = 16
#: How byte-level BPE splits a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ID_BITS = 20
#: The two ids in a key.
PAIR = (1 << 2 * ID_BITS) - 1


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}


class TokenPair:
    """Both tokenizers: a byte-level BPE from its JSON file and a SentencePiece model."""

    def __init__(self, byte_spec: bytes, piece_model: bytes):
        import numpy as np
        import sentencepiece
        import tiktoken

        spec = json.loads(byte_spec)
        added = {x["content"] for x in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][x] for x in merged]
        if order != sorted(order) or not all(bytes([x]) in ranks for x in range(256)):
            raise ValueError("the byte-level vocabulary lacks bytes, or its ids don't follow its merges")
        self.bytes_a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a[i] = token
        self.b = []
        for i in range(self.pieces_b.vocab_size()):
            piece = self.pieces_b.id_to_piece(i)
            self.b.append(bytes([int(piece[1:-1], 16)]) if self.pieces_b.is_byte(i) else piece.replace(SPACE, " ").encode())
        if max(len(self.a), len(self.b)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} tokens")
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in side]) for side in (self.a, self.b))
        # The byte side never joins words; a piece with a space inside could lie across a cut.
        inside = any(b" " in x.lstrip(b" ") for x in self.b)
        self.cut = None if inside else re.compile(r"(?<=\S) (?=\S)")

    def encode(self, text: str) -> tuple | None:
        """Ids and byte ends of both sides, or None if the pieces can't give the text back; single bytes always can.

        The model keeps every character but the one that it writes for a space.
        """
        import numpy as np

        if SPACE in text:
            return None
        a = np.array(self.bytes_a.encode_ordinary(" " + text), np.int32)
        b = np.array(self.pieces_b.encode(text), np.int32)
        a_ends, b_ends = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        return (a, a_ends, b, b_ends) if a_ends[-1] == b_ends[-1] else None


@functools.lru_cache(maxsize=2)
def token_pair(byte_spec: bytes, piece_model: bytes) -> TokenPair:
    """One pair per Python worker."""
    return TokenPair(byte_spec, piece_model)


class Fragment(NamedTuple):
    """Tokens of a byte range; ``a_cuts[i]`` and ``b_cuts[i]`` of them end at or before the i-th shared end.

    Tokens before the first cut and after the last are open.  ``sound`` is false if the text can't be aligned.
    """

    sound: bool
    a: object
    b: object
    a_cuts: object
    b_cuts: object


def fragment(a, a_ends, b, b_ends) -> Fragment:
    """Fragment of the tokens that end in one byte range."""
    import numpy as np

    if not len(a) or not len(b):
        return Fragment(True, a, b, np.empty(0, np.int64), np.empty(0, np.int64))
    first, last = min(a_ends[0], b_ends[0]), max(a_ends[-1], b_ends[-1])
    ends = np.zeros(last - first + 1, np.int8)
    ends[a_ends - first] = 1
    ends[b_ends - first] += 1
    return Fragment(True, a, b, np.flatnonzero(ends[a_ends - first] == 2) + 1, np.flatnonzero(ends[b_ends - first] == 2) + 1)


def joined(parts: list[Fragment]) -> Fragment:
    """Join neighbouring fragments; open ends that meet become one group or stay open together."""
    import numpy as np

    sound, a, b, a_cuts, b_cuts = zip(*parts)
    counts = [len(x) for x in a_cuts]

    def moved(cuts, tokens):
        before = np.cumsum([0, *map(len, tokens[:-1])])
        return np.concatenate(cuts) + np.repeat(before, counts)

    return Fragment(all(sound), np.concatenate(a), np.concatenate(b), moved(a_cuts, a), moved(b_cuts, b))


def unsound() -> Fragment:
    import numpy as np

    none = np.empty(0, np.int32)
    return Fragment(False, none, none, none, none)


def range_fragments(pair: TokenPair, text: str, start: int, size: int):
    """Fragments ``(first byte, fragment)`` of a part of a text that starts at byte ``start``."""
    import numpy as np

    tokens = pair.encode(text)
    if tokens is None:
        yield start, unsound()
        return
    a, a_ends, b, b_ends = tokens
    if start % size + a_ends[-1] <= size:
        yield start, fragment(*tokens)
        return
    edges = np.unique(np.r_[0, np.arange(size - start % size, a_ends[-1], size), a_ends[-1]])
    a_at, b_at = np.searchsorted(a_ends, edges, side="right"), np.searchsorted(b_ends, edges, side="right")
    for i, edge in enumerate(edges[:-1]):
        own_a, own_b = slice(a_at[i], a_at[i + 1]), slice(b_at[i], b_at[i + 1])
        yield start + int(edge), fragment(a[own_a], a_ends[own_a], b[own_b], b_ends[own_b])


def _packed_blocks(fragments):
    """Put whole aligned texts ``(doc_id, fragment)`` into blocks of about ``BLOCK_BYTES`` of text."""
    import numpy as np
    import pyarrow as pa

    def block(ids, parts):
        kept = [x if x.sound else unsound() for x in parts]
        groups = np.array([len(x.a_cuts) for x in kept], np.int64)
        whole = joined(kept)  # a whole text ends with a cut, so no group holds tokens of two
        sizes = (np.diff(x, prepend=0) for x in (whole.a_cuts, whole.b_cuts))
        narrow = (x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in (*sizes, whole.a, whole.b))
        aligned = Block(groups, *narrow)
        held = np.concatenate([linked_pairs(x)[0] & PAIR for x in block_parts(aligned)])
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (ids, *np.unique(held, return_counts=True))]
        columns = [pa.array([uuid.uuid4().int >> 65]), pa.array([B.packed(*aligned, level=6)], pa.binary()), *lists]
        return pa.RecordBatch.from_arrays(columns, ["block", "data", "ids", "pairs", "docs"])

    ids, parts, tokens = [], [], 0
    for id_, part in fragments:
        ids.append(id_)
        parts.append(part)
        tokens += len(part.a)
        if tokens >= BLOCK_BYTES // 4 or len(ids) >= 20_000:
            yield block(ids, parts)
            ids, parts, tokens = [], [], 0
    if ids:
        yield block(ids, parts)


def aligned_blocks(docs: DataFrame, byte_spec: bytes, piece_model: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Blocks of the aligned documents ``doc_id, text``: ``block, data, ids, pairs, docs``.

    ``data`` is read by ``read_block``.  ``pairs`` are the pairs of linked ids (side a shifted over
    side b) and ``docs`` the number of the block's documents that hold each.
    """
    import pyarrow as pa

    def short(batches):
        pair = token_pair(byte_spec, piece_model)

        def parts():
            for part in (part for batch in batches for part in B.text_slices(batch, "text")):
                for id_, text in zip(*(x.to_pylist() for x in part.columns)):
                    yield id_, next(range_fragments(pair, text, 0, 1 << 62))[1] if text else unsound()

        yield from _packed_blocks(parts())
        pa.default_memory_pool().release_unused()

    def cut(batches):
        pair = token_pair(byte_spec, piece_model)
        for batch in batches:
            for id_, text in zip(*(x.to_pylist() for x in batch.columns)):
                name, at, start = uuid.uuid4().hex, 0, 0
                while at < len(text):
                    found = pair.cut and pair.cut.search(text, at + range_bytes // 2)
                    stop = found.start() if found else len(text)
                    part = [pa.array([id_], pa.int64()), pa.array([name]), pa.array([start], pa.int64()), pa.array([text[at:stop]])]
                    yield pa.RecordBatch.from_arrays(part, ["doc_id", "of", "start", "text"])
                    start += 1 + len(text[at:stop].encode())
                    at = stop + 1

    def encode(batches):
        pair = token_pair(byte_spec, piece_model)
        for batch in batches:
            for id_, of, first, text in zip(*(x.to_pylist() for x in batch.columns)):
                for start, part in range_fragments(pair, text, first, range_bytes):
                    columns = [pa.array([id_], pa.int64()), pa.array([of]), pa.array([start], pa.int64()), pa.array([B.packed(*part)], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "of", "start", "data"])

    def reduce(table):
        table = table.sort_by("start")
        whole = B.packed(*joined([Fragment(*B.unpacked(x, 5)) for x in table["data"].to_pylist()]))
        return table.slice(0, 1).select(["doc_id", "of", "start"]).append_column("data", pa.array([whole], pa.binary()))

    def whole(batches):
        yield from _packed_blocks(
            (id_, Fragment(*B.unpacked(data, 5))) for batch in batches for id_, data in zip(*(x.to_pylist() for x in batch.columns))
        )

    size = F.octet_length(F.coalesce("text", F.lit("")))
    block = "block long, data binary, ids array<long>, pairs array<long>, docs array<long>"
    parts = docs.where(size > range_bytes).mapInArrow(cut, "doc_id long, of string, start long, text string")
    parts = materialize(parts.repartition("of", "start"), "long-text-parts")
    fragments = "doc_id long, of string, start long, data binary"
    longs = materialize(parts.mapInArrow(encode, fragments), "text-fragments")
    last, span = longs.agg(F.max("start")).first()[0], range_bytes
    while last is not None:
        span *= FAN_IN
        longs = longs.groupBy("of", F.floor(F.col("start") / span)).applyInArrow(reduce, fragments)
        last = last if span <= last else None
    blocks = docs.where(size <= range_bytes).mapInArrow(short, block)
    return materialize(blocks.unionByName(longs.select("doc_id", "data").mapInArrow(whole, block)), "aligned-blocks")


class Block(NamedTuple):
    """Aligned documents: each one's number of groups, each group's tokens on both sides, and all ids."""

    groups: object
    a_sizes: object
    b_sizes: object
    a: object
    b: object


def read_block(data: bytes) -> Block:
    return Block(*B.unpacked(data, 5))


def block_parts(block: Block, tokens: int = 1 << 17):
    """The block in runs of whole documents with about this many tokens, to bound the memory of work on it."""
    import numpy as np

    groups = np.r_[0, np.cumsum(block.groups)]
    a, b = (np.r_[0, np.cumsum(x, dtype=np.int64)] for x in (block.a_sizes, block.b_sizes))
    run = a[groups[1:]] // tokens
    edges = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(run)]
    for first, last in zip(edges, edges[1:]):
        g, h = groups[first], groups[last]
        yield Block(block.groups[first:last], block.a_sizes[g:h], block.b_sizes[g:h], block.a[a[g] : a[h]], block.b[b[g] : b[h]])


def linked_pairs(block: Block):
    """Sorted keys (document in the block, id on side a, id on side b) and the links of each."""
    import numpy as np

    doc = np.repeat(np.arange(len(block.groups)), block.groups) << 2 * ID_BITS
    a_sizes, b_sizes = block.a_sizes.astype(np.int64), block.b_sizes.astype(np.int64)
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    a, b = block.a.astype(np.int64) << ID_BITS, block.b.astype(np.int64)
    links = a_sizes * b_sizes
    wide = links > 256
    group = np.repeat(np.flatnonzero(~wide), links[~wide])
    ends = np.cumsum(links[~wide])
    place = np.arange(len(group)) - np.repeat(ends - links[~wide], links[~wide])
    across = b_sizes[group]
    keys, counts = np.unique(doc[group] | a[a_starts[group] + place // across] | b[b_starts[group] + place % across], return_counts=True)
    if wide.any():  # first the distinct ids of such a group, as it may repeat a few of them very often
        more = [(keys, counts)]
        for g in np.flatnonzero(wide):
            own_a, times_a = np.unique(a[a_starts[g] : a_starts[g] + a_sizes[g]], return_counts=True)
            own_b, times_b = np.unique(b[b_starts[g] : b_starts[g] + b_sizes[g]], return_counts=True)
            more.append(((doc[g] | own_a[:, None] | own_b).ravel(), (times_a[:, None] * times_b).ravel()))
        keys, counts = (np.concatenate(x) for x in zip(*more))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        keys, counts = keys[order][first], np.add.reduceat(counts[order], first)
    return keys, counts


@functools.lru_cache(maxsize=1)
def _signed_numbers(count: int) -> list[str]:
    """Decimal numbers below ``count`` behind a comma, then behind a semicolon, then behind a bar."""
    return [sign + str(i) for sign in ",;|" for i in range(count)]


def written_groups(block: Block) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
    import numpy as np

    a_ends, b_ends = (np.cumsum(x, dtype=np.int64) for x in (block.a_sizes, block.b_sizes))
    a_starts, b_starts = a_ends - block.a_sizes, b_ends - block.b_sizes
    signs = np.empty(len(block.a) + len(block.b), np.int64)
    codes = np.empty_like(signs)
    at_a = np.arange(len(block.a)) + np.repeat(b_starts, block.a_sizes)
    at_b = np.arange(len(block.b)) + np.repeat(a_ends, block.b_sizes)
    codes[at_a], codes[at_b], signs[:] = block.a, block.b, 0
    signs[a_starts + b_starts], signs[a_ends + b_starts] = 1, 2
    most = 1 << int(codes.max(initial=1)).bit_length()
    table = _signed_numbers(most)
    codes += signs * most
    ends = np.r_[0, a_ends + b_ends][np.cumsum(block.groups)]
    starts = np.r_[0, ends[:-1]]
    return ["".join(map(table.__getitem__, codes[s:e].tolist()))[1:] for s, e in zip(starts, ends)]


def align_tokens(
    docs: DataFrame,
    byte_spec: bytes,
    piece_model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Per document its aligned ``groups`` and how common their links are in the corpus.

    ``n_links`` counts the pairs of tokens that share a group, ``count_sum`` adds up the number of
    documents that hold each such pair of ids, and ``n_best`` counts the links that no other
    partner of their id on side a exceeds.
    """
    import numpy as np
    import pyarrow as pa

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = aligned_blocks(named, byte_spec, piece_model, range_bytes)
    held = F.explode(F.arrays_zip("pairs", "docs")).alias("held")
    pairs = blocks.select(F.col("block").alias("of"), held).select("of", F.col("held.pairs").alias("pair"), "held.docs")
    best = F.max("total").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))  # a row per id of side b at most
    known = pairs.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("best", F.col("total") == best)
    told = pairs.select("of", "pair").join(materialize(known, "pair-totals"), "pair")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def finish(left, right):
        token_pair.cache_clear()  # workers that encoded texts are used again, but need no tokenizer here
        pa.default_memory_pool().release_unused()
        row = left.to_pylist()[0]
        right = right.sort_by("pair")
        pair, total, top = (right[x].to_numpy().astype(np.int64) for x in ("pair", "total", "best"))
        counts, groups = [], []
        for part in block_parts(read_block(row["data"])):
            keys, links = linked_pairs(part)
            at = np.searchsorted(pair, keys & PAIR)
            owner = np.repeat(np.arange(len(part.groups)), part.groups)
            sums = np.zeros((len(names), len(part.groups)), np.int64)
            np.add.at(sums[0], owner, part.a_sizes)
            np.add.at(sums[1], owner, part.b_sizes)
            sums[2] = part.groups
            for into, values in zip(sums[3:], (links, links * top[at], links * total[at])):
                np.add.at(into, keys >> 2 * ID_BITS, values)
            counts.append(sums)
            groups.append(pa.array(written_groups(part), pa.string()))
        columns = [pa.array(row["ids"], pa.int64()), *map(pa.array, np.concatenate(counts, axis=1)), pa.chunked_array(groups, pa.string())]
        return pa.Table.from_arrays(columns, ["doc_id", *names, "groups"])

    schema = "doc_id long, " + ", ".join(f"{x} long" for x in names) + ", groups string"
    return blocks.select("block", "data", "ids").groupBy("block").cogroup(told.groupBy("of")).applyInArrow(finish, schema)
