"""Exact removal of repeated substrings by column-wise suffix sorting.

Suffixes of many strings are sorted together by inserting one symbol per string each
round, from the last column to the first: a stable sort by the new symbol keeps the order
of what follows it, and the common prefixes of neighbours grow by one or are the least
over the strings between them.  The columns lie in a sequential file, one read a round.

Sorting all suffixes of a corpus at once would need a round per byte of the longest
document.  So documents are cut into strings around anchors: in every window of
``length`` bytes the smallest hash of 18 bytes names an anchor, equal windows have equal
anchors at equal places, and each string holds all windows of its anchor.  Anchors that
occur once in the corpus can't lie in a repeated window and are left out.  Strings of one
anchor meet in one shard.  A block sends each distinct string once, for the smallest id
that holds it, and marks its later copies itself, so a shard's work on copies of one text
grows with the number of blocks, not of copies.

A byte is removed if a window that covers it also starts in a document with a smaller id.
Null texts are empty.  Documents with equal ids don't remove each other's bytes; a null id
comes before all others.  Windows never cross documents.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame

from demandlab.llm import blocks as B

SEED_BYTES = 18
FIRST = -(1 << 63)
#: Starts a message that is an answer already and only has to come back to its block.
ANSWERED = b"="


def _anchors(data, ends, length: int):
    """Places of all windows' anchors in a block and their hashes."""
    import numpy as np

    found = []
    size = 1 << 21
    for at in range(0, max(len(data) - length + 1, 0), size):
        part = data[at : at + size + length - 1]
        hashes = B.RunHasher(part).runs(SEED_BYTES)
        places = B.window_minima(hashes, length - SEED_BYTES + 1)
        borders = ends[(ends > at) & (ends < at + len(part))] - at
        crossing = (borders[:, None] - np.arange(1, length)).ravel()
        inside = np.ones(len(places), bool)
        inside[crossing[(crossing >= 0) & (crossing < len(places))]] = False
        places = places[inside]
        places = places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places
        found.append((places + at, hashes[places]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, hashes = (np.concatenate(x) for x in zip(*found))
    places, first = np.unique(places, return_index=True)
    return places, hashes[first]


def later_copies(strings, low, high, ids):
    """Which strings also lie, with the same real bytes, in a document with a smaller id."""
    import numpy as np

    width = strings.shape[1]
    column = np.arange(width)
    real = np.where((column >= low[:, None]) & (column < high[:, None]), strings, 0)
    rows = np.column_stack([real, low, high]).astype(np.uint8)
    _, same = np.unique(rows.view(np.dtype((np.void, width + 2))).ravel(), return_inverse=True)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, same, ids)
    return ids > least[same]


def repeated_windows(columns, width: int, groups, low, high, ids, length: int):
    """Bit ``c`` of a string's mask: its window from column ``c`` also lies in a string with a smaller id.

    ``columns`` is an open file of ``width`` columns with a byte per string; strings are
    sorted by ``groups`` and compared within them; a string is real from ``low`` to ``high``.
    """
    import numpy as np

    count = len(groups)
    order = np.arange(count)
    common = np.zeros(count + 1, np.uint8)
    masks = np.zeros(count, np.uint64)
    for column in range(width - 1, -1, -1):
        columns.seek(column * count)
        symbols = np.frombuffer(columns.read(count), np.uint8)
        keys = groups * 256 + symbols[order]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        before, now = moved[same - 1], moved[same]
        least = common[now]
        far = np.flatnonzero(now - before > 1)[::-1]
        if len(far):
            spans = np.column_stack([before[far] + 1, now[far] + 1]).ravel()
            least[far] = np.minimum.reduceat(common, spans)[::2]
        common[:count] = 0
        common[same] = np.minimum(least, length - 1) + 1
        order = order[moved]
        if column <= width - length:
            starts = np.flatnonzero(common[:count] < length)
            sizes = np.diff(np.r_[starts, count])
            many = np.repeat(sizes > 1, sizes)
            if not many.any():
                continue
            own = order[many]
            real = (low[own] <= column) & (column + length <= high[own])
            named = np.where(real, ids[own], np.iinfo(np.int64).max)
            sizes = sizes[sizes > 1]
            least_id = np.repeat(np.minimum.reduceat(named, np.cumsum(sizes) - sizes), sizes)
            hit = own[real & (named > least_id)]
            masks[hit] |= np.uint64(1 << column)
    return masks


def repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents with ``answers`` that tell which windows repeat; read them with ``covered``."""
    import numpy as np

    before = length - SEED_BYTES
    width = before + length
    blocks = B.pack_documents(docs, id_col, text_col)
    shards = B.shard_count(blocks)

    def anchors(row):
        data = np.frombuffer(B.block_text(row), np.uint8)
        ends = np.cumsum(row["sizes"])
        return data, ends, *_anchors(data, ends, length)

    def ask_anchors(row):
        yield from B.send_recurring(anchors(row)[3], shards)

    def send_strings(row):
        data, ends, places, hashes = anchors(row)
        known = B.read_recurring(hashes, shards, row["answers"])
        hit = np.isin(hashes, known)
        places, hashes = places[hit], hashes[hit]
        doc = np.searchsorted(ends, places, side="right")
        starts = ends[doc] - np.array(row["sizes"])[doc]
        low = np.maximum(starts - (places - before), 0).astype(np.uint8)
        high = np.minimum(ends[doc] - (places - before), width).astype(np.uint8)
        ids = np.array([FIRST if x is None else x for x in row["ids"]], np.int64)[doc]
        padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
        strings = padded[places[:, None] + np.arange(width)]
        copy = later_copies(strings, low, high, ids)
        if copy.any():
            column = np.arange(width - length + 1)
            whole = (column >= low[copy][:, None]) & (column + length <= high[copy][:, None])
            masks = (whole.astype(np.uint64) << column.astype(np.uint64)).sum(1, dtype=np.uint64)
            yield zlib.crc32(row["block"].encode()) % shards, ANSWERED + B.packed(places[copy].astype(np.uint32), masks)
        sent = np.flatnonzero(~copy)
        order, borders = B.by_shard(hashes[sent], shards)
        for shard in np.flatnonzero(np.diff(borders)):
            part = sent[order[borders[shard] : borders[shard + 1]]]
            yield int(shard), B.packed(places[part].astype(np.uint32), ids[part], low[part], high[part], strings[part])

    def sort_strings(messages):
        parts = [B.unpacked(x, 5) for x in messages if not x.startswith(ANSWERED)]
        answers = own_masks(parts) if parts else iter(())
        for x in messages:
            yield x[len(ANSWERED) :] if x.startswith(ANSWERED) else next(answers)

    def anchor_hashes(strings):
        starts = np.arange(len(strings)) * SEED_BYTES
        return B.RunHasher(strings[:, before : before + SEED_BYTES].ravel()).ranges(starts, starts + SEED_BYTES)

    def own_masks(parts):
        import tempfile

        hashes = np.concatenate([anchor_hashes(x[4]) for x in parts])
        ids, low, high = (np.concatenate([x[i] for x in parts]) for i in (1, 2, 3))
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        groups = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]]).astype(np.int64)
        with tempfile.TemporaryFile() as columns:
            for column in range(width):
                columns.write(np.concatenate([x[4][:, column] for x in parts])[order].tobytes())
            sorted_masks = repeated_windows(columns, width, groups, low[order], high[order], ids[order], length)
        masks = np.empty(len(order), np.uint64)
        masks[order] = sorted_masks
        at = 0
        for part in parts:
            own = masks[at : at + len(part[0])]
            hit = own != 0
            yield B.packed(part[0][hit], own[hit]) if hit.any() else None
            at += len(own)

    known = B.ask_shards(blocks, ask_anchors, B.recurring, "recurring-anchors")
    masks = B.ask_shards(blocks.join(known, "block"), send_strings, sort_strings, "repeated-windows")
    return blocks.join(masks, "block", "left")


def covered(row: dict, length: int = 50):
    """Bytes of a block and, for each, whether a repeated window covers it."""
    import numpy as np

    data = np.frombuffer(B.block_text(row), np.uint8)
    starts = np.zeros(len(data) + length, np.int32)
    for x in row["answers"] or []:
        places, masks = B.unpacked(x["message"], 2)
        for column in range(length - SEED_BYTES + 1):
            hit = (masks >> np.uint64(column)) & np.uint64(1) == 1
            starts[places[hit].astype(np.int64) - (length - SEED_BYTES) + column] = 1
    total = np.cumsum(starts)
    total[length:] -= total[:-length].copy()
    return data, total[: len(data)] > 0


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept`` with the bytes that stay."""
    import numpy as np
    import pyarrow as pa

    def cut(row):
        data, gone = covered(row, length)
        ends = np.cumsum(row["sizes"])
        out = []
        for id_, size, end in zip(row["ids"], row["sizes"], ends):
            own = gone[end - size : end]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((id_, size, int(own.sum()), spans, data[end - size : end][~own].tobytes()))
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_bytes(docs, length, id_col, text_col)
    return B.each_block(found, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
