"""SentencePiece BPE encoding with a table of last tokens, and decoding.

A merge-based encoding has one last token for every prefix of a text.  An Aho-Corasick
automaton over the vocabulary lists the tokens that end at each character; the one that
may stand after the last token of the prefix before it is stored.  Whether two tokens
may stand side by side is tested once by merging their joined characters, and kept.
The ids are then read off backwards.

No merge crosses a space, so a text is cut before each run of spaces and the encodings
of frequent units are kept.  Characters outside the vocabulary become their UTF-8 bytes.

Null and empty texts give just the end id and decode to an empty text.  Other columns
are kept, so rows with equal texts or ids stay separate.
"""

from __future__ import annotations

import functools
import heapq
import re
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from demandlab.llm.blocks import text_slices

SPACE = "▁"
#: Units kept per Python worker; when full, they make way for new ones unless used again.
KEPT_UNITS = 100_000
#: Tested pairs of tokens kept per Python worker.
KEPT_PAIRS = 500_000


class Fits(dict):
    """Whether merging leaves a border between two tokens, by both ids in one number; tested when first asked."""

    def __init__(self, codec: PieceEncoder):
        self.codec = codec

    def __missing__(self, pair: int) -> bool:
        left, right = pair >> 20, pair & 0xFFFFF
        a, b = self.codec.pieces.get(left, ""), self.codec.pieces[right]
        if len(self) >= KEPT_PAIRS:
            self.clear()
        fit = self[pair] = not a or self.codec.merged(a + b) == [a, b]
        return fit


class PieceEncoder:
    """Encoder for a BPE model with byte fallback and an identity normalizer."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        self.end = self.model.eos_id()
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        for i in range(size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.ids[piece], self.rank[piece] = i, -self.model.get_score(i)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:  # else no merge leads to it
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.lengths = {i: len(piece) for piece, i in self.ids.items()}
        self.decimal = [str(i) for i in range(size)]
        self.fits = Fits(self)
        self.kept: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        lines = not any("\n" in piece for piece in self.ids)
        self.units = re.compile(" +[^ \n]*|[^ \n]+|\n" if lines else " +[^ ]*")

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text by rank, leftmost first."""
        parts = list(text)
        after = list(range(1, len(parts))) + [-1]
        before = list(range(-1, len(parts) - 1))
        heap = [
            (self.rank[pair], i, pair)
            for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in self.rank
        ]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j < 0 or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (new := pair + parts[k]) in self.rank:
                    heapq.heappush(heap, (self.rank[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in self.rank:
                heapq.heappush(heap, (self.rank[new], h, new))
        return [x for x in parts if x]

    def known(self, text: str) -> list[int] | None:
        """Ids of a text, or None if a character is outside the vocabulary."""
        last: list[int | None] = [None] * (len(text) + 1)
        last[0] = 0  # an id that no text has; every token may follow it
        fits = self.fits
        for stop, (length, token) in self.automaton.iter(text):
            if last[stop + 1] is None:
                before = last[stop + 1 - length]
                if before is not None and fits[before << 20 | token]:
                    last[stop + 1] = token
        if None in last:
            return None
        ids = []
        at = len(text)
        while at:
            token = last[at]
            ids.append(token)
            at -= self.lengths[token]
        ids.reverse()
        return ids

    def unit(self, text: str) -> list[int]:
        text = text.replace(" ", SPACE)
        ids = self.known(text)
        if ids is None:
            ids, run = [], ""
            for char in text:
                if char in self.ids:
                    run += char
                else:
                    ids += self.known(run) + [self.bytes[x] for x in char.encode()]
                    run = ""
            ids += self.known(run)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text and the end id."""
        if len(self.kept) > KEPT_UNITS:
            self.older, self.kept = self.kept, {}
        kept, older = self.kept, self.older
        units = self.units.findall(" " + text.replace(SPACE, " ")) if text else []
        found = list(map(kept.get, units))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    unit = units[i]
                    found[i] = ids = kept.get(unit) or older.get(unit) or self.unit(unit)
                    if len(unit) <= 64:
                        kept[unit] = ids
        found.append([self.end])
        return list(chain.from_iterable(found))

    def written(self, ids: list[int]) -> str:
        """Decimal ids joined by one space."""
        return " ".join(map(self.decimal.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker and model."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of every whole text as an array column (replacing one of that name)."""
    import pyarrow as pa

    def encode(batches):
        codec = encoder(model)
        for part in (part for batch in batches for part in text_slices(batch, text_col)):
            ids = [codec.encode(x or "") for x in part.column(text_col).to_pylist()]
            yield part.append_column(ids_col, pa.array(ids, pa.list_(pa.int32())))

    kept = docs.drop(ids_col)
    return kept.mapInArrow(encode, kept.select("*").schema.add(ids_col, T.ArrayType(T.IntegerType())))


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the decoded text of an array of ids (null ids: empty)."""
    import pyarrow as pa

    def decode(batches):
        codec = encoder(model)
        for batch in batches:
            texts = [codec.decode(x or []) for x in batch.column(ids_col).to_pylist()]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    kept = encoded.drop(text_col)
    return kept.mapInArrow(decode, kept.select("*").schema.add(text_col, "string"))


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and digest of each text's ids, and the digest of the text decoded from them."""
    import hashlib

    import pyarrow as pa

    def digest(batches):
        codec = encoder(model)
        for part in (part for batch in batches for part in text_slices(batch, text_col)):
            rows = []
            for text in part.column(1).to_pylist():
                ids = codec.encode(text or "")
                back = codec.decode(ids)
                rows.append((len(ids), hashlib.sha256(codec.written(ids).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
            n, a, b = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(a), pa.array(b)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(id_col, text_col).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
