"""Removal of repeated passages with Aho-Corasick automata.

First the corpus tells which passages recur.  In every window of ``window`` words the
smallest hash of eight words names an anchor; anchors that occur once can't lie in a
recurring window.  The windows of the others are compared by 96-bit hashes, which confirms
those that also start earlier: in a document with a smaller id, or before in the same one.

Then each block of documents compiles an automaton of its confirmed passages, each as long
as it recurs unbroken, and streams its documents through it to locate every occurrence.
Passages that start earlier elsewhere go wherever they occur; of the others the first
occurrence stays.

Words are runs of characters other than ASCII white space.  Null texts have no words.
Documents with equal ids count in the order of their blocks; a null id comes first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from demandlab.llm import blocks as B

SEED_WORDS = 8
FIRST = -(1 << 63)
WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


class BlockWords:
    """The words of a block's documents in order of id, and the hashes of their windows."""

    def __init__(self, row: dict, window: int):
        import numpy as np

        text = B.block_text(row)
        stops = np.cumsum(row["sizes"], dtype=np.int64)
        known = [FIRST if x is None else x for x in row["ids"]]
        self.order = sorted(range(len(known)), key=known.__getitem__)
        self.ids = np.array([known[i] for i in self.order], np.int64)
        self.raw = [text[stops[i] - row["sizes"][i] : stops[i]] for i in self.order]
        split = [x.split() for x in self.raw]
        self.counts = np.array([len(x) for x in split], np.int64)
        self.stops = np.cumsum(self.counts)
        # Each document's words between single spaces, documents on lines of their own.
        self.line = b"\n".join(b" " + b" ".join(x) + b" " for x in split if x)
        self.data = np.frombuffer(self.line, np.uint8)
        spaces = np.flatnonzero(self.data == 32)
        last = np.cumsum(self.counts[self.counts > 0] + 1) - 1
        self.begin = np.delete(spaces, last) + 1
        self.end = spaces[np.setdiff1d(np.arange(len(spaces)), np.r_[0, last[:-1] + 1] if len(last) else [])]
        self.doc = np.repeat(np.arange(len(split)), self.counts)
        total = len(self.begin)
        starts = np.arange(max(total - window + 1, 0))
        self.starts = starts[starts + window <= self.stops[self.doc[starts]]] if total else starts
        self.window = window
        if len(self.starts):
            self.hasher = B.RunHasher(self.data)
            seeds = self.hasher.ranges(self.begin[: total - SEED_WORDS + 1], self.end[SEED_WORDS - 1 :])
            places = B.window_minima(seeds, window - SEED_WORDS + 1)[self.starts]
            self.anchors = seeds[places]
            self.new_anchor = np.r_[True, places[1:] != places[:-1]]
        else:
            self.anchors, self.new_anchor = np.empty(0, np.uint64), np.empty(0, bool)

    def anchor_places(self):
        """The anchors' hashes, each place once."""
        return self.anchors[self.new_anchor]

    def keep_recurring(self, known) -> None:
        """Keep the windows whose anchor recurs; find the first of each distinct one in the block."""
        import numpy as np

        place = np.minimum(np.searchsorted(known, self.anchors), max(len(known) - 1, 0))
        self.starts = self.starts[known[place] == self.anchors] if len(known) else self.starts[:0]
        stops = self.end[self.starts + self.window - 1] if len(self.starts) else self.starts
        hashes = self.hasher.ranges(self.begin[self.starts], stops) if len(self.starts) else np.empty(0, np.uint64)
        self.distinct, first, self.member = np.unique(hashes, return_index=True, return_inverse=True)
        self.first = self.starts[first]

    def second_hashes(self):
        import numpy as np

        other = B.RunHasher(self.data, seed=8)
        return (other.ranges(self.begin[self.first], self.end[self.first + self.window - 1]) >> np.uint64(32)).astype(np.uint32)

    def removed(self, earlier):
        """Words to remove; ``earlier`` tells which distinct windows start earlier in another block."""
        import ahocorasick
        import numpy as np

        gone = np.zeros(len(self.begin) + 1, np.int32)
        source = np.where(earlier[self.member], -1, self.first[self.member])
        later = source != self.starts
        starts, source = self.starts[later], source[later]
        if not len(starts):
            return gone[:-1] > 0
        # A passage goes on while windows follow each other here and, if it is known, at their first place.
        follows = (np.diff(starts) == 1) & (np.diff(self.doc[starts]) == 0)
        here = source >= 0
        follows &= here[1:] == here[:-1]
        follows &= ~here[1:] | ((np.diff(source) == 1) & (np.diff(self.doc[np.maximum(source, 0)]) == 0))
        heads = np.flatnonzero(np.r_[True, ~follows])
        tails = np.r_[heads[1:], len(starts)] - 1
        line = self.line.decode("latin-1")
        automaton = ahocorasick.Automaton()
        passages: dict[str, int] = {}
        seen = []
        for a, b in zip(heads.tolist(), tails.tolist()):
            passage = line[self.begin[starts[a]] - 1 : self.end[starts[b] + self.window - 1] + 1]
            if passage not in passages:
                passages[passage] = len(seen)
                automaton.add_word(passage, (len(seen), len(passage)))
                seen.append(not here[a])
        automaton.make_automaton()
        opened, closed = [], []
        for stop, (number, length) in automaton.iter(line):
            if seen[number]:
                opened.append(stop - length + 2)
                closed.append(stop)
            seen[number] = True
        np.add.at(gone, np.searchsorted(self.begin, opened), 1)
        np.add.at(gone, np.searchsorted(self.end, closed) + 1, -1)
        return np.cumsum(gone)[:-1] > 0


def _starts_earlier(messages: list[bytes]):
    """Answer each window by a bit: whether it starts earlier in another block."""
    import numpy as np

    parts = [B.unpacked(x, 3) for x in messages]
    hashes, checks, ids = (np.concatenate(x) for x in zip(*parts))
    block = np.repeat(np.arange(len(parts)), [len(x[0]) for x in parts])
    order = np.lexsort((block, ids, checks, hashes))
    same = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    later = np.empty(len(order), bool)
    later[order] = np.r_[False, same]
    at = 0
    for part in parts:
        own = later[at : at + len(part[0])]
        yield np.packbits(own).tobytes() if own.any() else None
        at += len(own)


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, rest`` for every document.

    ``kept`` is the text without the removed words, each with the white space after it;
    ``rest`` holds the columns named in ``keep``.
    """
    import numpy as np
    import pyarrow as pa
    from itertools import compress

    blocks = B.pack_documents(docs, id_col, text_col, keep)
    shards = B.shard_count(blocks)
    rest_type = to_arrow_type(blocks.schema["rest"].dataType.elementType)

    def ask_anchors(row):
        yield from B.send_recurring(BlockWords(row, window).anchor_places(), shards)

    def ask_windows(row):
        words = BlockWords(row, window)
        words.keep_recurring(B.read_recurring(words.anchors, shards, row["answers"]))
        if len(words.distinct):
            checks, ids = words.second_hashes(), words.ids[words.doc[words.first]]
            order, borders = B.by_shard(words.distinct, shards)
            for shard in np.flatnonzero(np.diff(borders)):
                part = order[borders[shard] : borders[shard + 1]]
                yield int(shard), B.packed(words.distinct[part], checks[part], ids[part])

    known = B.ask_shards(blocks, ask_anchors, B.recurring, "recurring-anchors")
    asking = blocks.join(known, "block", "left")
    earlier = B.ask_shards(asking, ask_windows, _starts_earlier, "earlier-windows")
    final = asking.withColumnRenamed("answers", "anchors").join(earlier, "block", "left")

    def cut(row):
        words = BlockWords(row, window)
        words.keep_recurring(B.read_recurring(words.anchors, shards, row["anchors"]))
        found = np.zeros(len(words.distinct), bool)
        order, borders = B.by_shard(words.distinct, shards)
        for x in row["answers"] or []:
            part = order[borders[x["shard"]] : borders[x["shard"] + 1]]
            found[part] = np.unpackbits(np.frombuffer(x["message"], np.uint8), count=len(part)).astype(bool)
        gone = words.removed(found)
        out = []
        for i, raw, count, stop in zip(words.order, words.raw, words.counts.tolist(), words.stops.tolist()):
            own = gone[stop - count : stop]
            removed = int(own.sum())
            if removed:
                lead = raw[: len(raw) - len(raw.lstrip())]
                raw = lead + b"".join(compress(WORD.findall(raw), (~own).tolist()))
            out.append((row["ids"][i], count, removed, raw.decode(), row["rest"][i]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), rest_type]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept", "rest"])

    schema = T.StructType()
    for name in ("doc_id", "n_words", "n_removed"):
        schema = schema.add(name, "long")
    return B.each_block(final, cut, schema.add("kept", "string").add("rest", blocks.schema["rest"].dataType.elementType))
