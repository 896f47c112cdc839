"""Ranked lexical search that scores equal bags of words once.

Of a document only the words of the items matter, with how often each occurs and the
document's length factor.  Documents that agree in these form a class: they are dealt by
a hash of them and compared in full.  Each class is scored once for every item, and its
documents take the score in ascending order of their ids.

Words are runs of letters, digits and characters outside ASCII; only A-Z are lower-cased.
With ``N`` documents that hold words, ``L`` words in all of them, ``n`` words in a document
and ``df`` documents with a term, a term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``
and a document's length factor ``m`` is ``75 + 25 n N div L``.  A score is the sum of
``weight * (10^9 tf div (1000 tf + 12 m))`` over an item's words, repeats included.

Null, empty and wordless texts are never found, nor do they count in the statistics.
Documents without an id count in the statistics but are not returned.  Repeated rows of
documents are ranked one by one.  Texts of items with equal ids are searched as one item;
repeated rows of items count once.  Empty tables give an empty result.  Other columns are
ignored.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize

#: Every byte as it stands in a word, or a space between words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Words of a whole text in UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Items:
    """The searched items: a place for every word, and the items that hold it with their counts."""

    def __init__(self, ids: list, texts: list[list[str | None]]):
        import numpy as np

        self.ids = ids
        counts = [Counter(chain.from_iterable(map(words, x))) for x in texts]
        self.places = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        word = np.array([self.places[w] for x in counts for w in x], np.int64)
        item = np.repeat(np.arange(len(ids)), [len(x) for x in counts])
        order = np.argsort(word, kind="stable")
        self.items = item[order]
        self.counts = np.array([n for x in counts for n in x.values()], np.int64)[order]
        self.starts = np.searchsorted(word[order], np.arange(len(self.places) + 1))

    def bag(self, text: str | None) -> tuple[int, bytes]:
        """Number of words of a text, and the items' words in it with their counts."""
        import numpy as np

        found = words(text)
        held = Counter(map(self.places.get, found))
        held.pop(None, None)
        return len(found), np.array(sorted(held.items()), "<u4").tobytes()


def read_bags(bags: list[bytes]):
    """Owner, word and count of every entry of several bags."""
    import numpy as np

    entries = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), [len(x) // 8 for x in bags]), entries[:, 0], entries[:, 1]


def bag_scores(items: Items, weights, bags: list[bytes], m):
    """Scores of bags (rows) for items (columns) as whole numbers."""
    import numpy as np

    owner, word, tf = read_bags(bags)
    worth = weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * m[owner]))
    lengths = items.starts[word + 1] - items.starts[word]
    at = np.arange(lengths.sum()) + np.repeat(items.starts[word] - np.cumsum(lengths) + lengths, lengths)
    scores = np.zeros(len(bags) * len(items.ids), np.int64)
    np.add.at(scores, np.repeat(owner, lengths) * len(items.ids) + items.items[at], np.repeat(worth, lengths) * items.counts[at])
    return scores.reshape(len(bags), len(items.ids))


def _search(docs: DataFrame, items: Items, top: int, id_type: str) -> DataFrame:
    import numpy as np
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast(items)
    places = len(items.places)
    names = pa.array(items.ids, pa.string() if id_type == "string" else pa.int64())

    def fill(batches):
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                n, bags = zip(*map(shared.value.bag, part.column(1).to_pylist()))
                columns = [part.column(0), pa.array(n, pa.int64()), pa.array(bags, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "bag"])

    bags = materialize(docs.mapInArrow(fill, "doc_id long, n long, bag binary").where("n > 0"), "item-words")

    def frequencies(batches):
        held = np.zeros(places, np.int64)
        for batch in batches:
            held += np.bincount(read_bags(batch.column(0).to_pylist())[1], minlength=len(held))
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held[word])], ["word", "docs"])

    texts, total = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = bags.select("bag").mapInArrow(frequencies, "word long, docs long").groupBy("word").agg(F.sum("docs")).toArrow()
    df = np.zeros(places)
    df[counted[0].to_numpy()] = counted[1].to_numpy()
    weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * df + 1))).astype(np.int64)

    m = F.expr(f"75 + (25 * n * {texts}L) div {max(total, 1)}L")
    known = bags.where("octet_length(bag) > 0 AND doc_id IS NOT NULL").withColumn("m", m)
    same = ["digest", "m", "bag"]
    inside = Window.partitionBy(*same).orderBy("doc_id")
    # No item can list more than ``top`` documents of a class.
    firsts = known.withColumn("digest", F.xxhash64("bag", "m")).withColumn("place", F.row_number().over(inside)).where(F.col("place") <= top)
    classes = firsts.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))

    def score(batches):
        items = shared.value
        rows = max(1, min(2048, (1 << 23) // (len(items.items) + len(items.ids) + 1)))
        least = np.ones(len(items.ids), np.int64)
        for batch in (whole.slice(i, rows) for whole in batches for i in range(0, whole.num_rows, rows)):
            found = bag_scores(items, weights, batch.column(0).to_pylist(), batch.column(1).to_numpy())
            if len(found) >= top:
                least = np.maximum(least, np.partition(found, len(found) - top, axis=0)[len(found) - top])
            row, item = np.nonzero(found >= least)
            if len(row):
                members = batch.column(2).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(found[row, item]), members], ["item_id", "score", "members"])

    scored = classes.select("bag", "m", "members").mapInArrow(score, f"item_id {id_type}, score long, members array<long>")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    listed = scored.select("item_id", "score", F.explode("members").alias("doc_id")).withColumn("rank", F.row_number().over(order))
    return listed.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    item_id: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Equal scores go by ascending id.  The items are searched in blocks of about ``block_bytes``
    of text, each against all documents, so what a task holds of them is bounded.
    """
    id_type = "long" if items.schema[item_id].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "string"
    named = items.select(F.col(item_id).cast(id_type).alias("item_id"), F.col(text_col).alias("text")).distinct()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        own = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts: dict = {}
        for row in own.orderBy("item_id", "text").toLocalIterator():
            texts.setdefault(row.item_id, []).append(row.text)
        found.append(_search(docs, Items(list(texts), list(texts.values())), top, id_type))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
