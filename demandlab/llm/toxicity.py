"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

A word counts by its first letters, at several lengths, so inflected forms meet.  Every term
of the labelled examples is indexed, clean ones included.  Its weight grows with its rarity
among all documents and with how clearly it goes with one of the labels.  Terms of no example
are left out; they would lower all cosines of a document alike.

Terms of few examples have lists of postings, which are summed in full.  For terms of many
examples the index knows the greatest weight in each block of examples.  A document skips the
blocks that can't hold one of its nearest examples by these bounds, so the neighbours are exact.

The votes of the neighbours count by their cosine and are drawn towards the label's share
among the examples, which is also the score of documents without any known term.  The
neighbours' ids are returned as evidence.

The examples are a sample of the labelled documents, bounded by the bytes of their texts, so
index and terms take the same memory whatever the size of the corpus.

Null and empty texts have no terms.  Repeated rows are scored one by one; of several labels of
an id the greatest counts.  Rows without an id get a score but are no examples.  Without toxic
examples every score is zero, and an empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.blocks import text_slices
from demandlab.session import materialize

WORD = re.compile(r"[^\W\d_]+")


def stems(text: str | None) -> list[str]:
    """Beginnings of four, six and eight letters of each word of a text, or the whole short word."""
    words = WORD.findall((text or "").lower())
    return [w[:4] for w in words] + [w[:6] for w in words if len(w) > 4] + [w[:8] for w in words if len(w) > 6]


def label_terms(examples: DataFrame):
    """All terms of the examples, common ones first, and a factor for each that grows with its log-likelihood ratio.

    Equal texts count once per label, so one text with many copies can't make terms telling.
    """
    import numpy as np
    import pyarrow as pa

    def distinct(batches):
        for batch in batches:
            terms = pa.array([sorted(set(stems(x))) for x in batch.column(1).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), terms], ["label", "terms"])

    marked = examples.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    firsts = materialize(marked.groupBy("label", "digest").agg(F.min("text").alias("text")), "distinct-examples")
    n, toxic = firsts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    seen = firsts.select("label", "text").mapInArrow(distinct, "label int, terms array<string>")
    counts = seen.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("with_label"), F.count("*").alias("docs")
    )
    found = counts.toArrow().sort_by([("docs", "descending"), ("term", "ascending")])
    a, k = (found[x].to_numpy().astype(float) for x in ("with_label", "docs"))
    share = toxic / max(n, 1)
    part = lambda x, expected: x * np.log(np.where(x > 0, x, 1) / np.where(x > 0, expected, 1))
    ratio = 2 * (part(a, k * share) + part(k - a, k * (1 - share)))
    return found["term"].combine_chunks(), 1 + np.maximum(ratio, 0)


def vectors(docs: DataFrame, terms) -> DataFrame:
    """``doc_id, terms, counts`` with places in ``terms`` (an Arrow array) and how often each occurs in the whole text."""
    from itertools import repeat

    import numpy as np
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        place = {t: i for i, t in enumerate(shared.value.to_pylist())}
        for part in (part for batch in batches for part in text_slices(batch, "text")):
            found = []
            for text in part.column(1).to_pylist():
                at = np.fromiter(map(place.get, stems(text), repeat(-1)), np.int32)
                found.append(np.unique(at[at >= 0], return_counts=True))
            ends = np.cumsum([0, *[len(x) for x, _ in found]]).astype(np.int32)
            arrays = [pa.ListArray.from_arrays(ends, np.concatenate(x).astype(np.int32)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, terms array<int>, counts array<int>")


def document_frequencies(vecs: DataFrame, terms: int):
    """Number of documents that hold each term; a task adds up its own before they are sent."""
    import numpy as np
    import pyarrow as pa

    def count(batches):
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "docs"])

    found = vecs.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    docs = np.zeros(terms)
    docs[found["term"].to_numpy()] = found["docs"].to_numpy()
    return docs


def _runs(starts, sizes):
    """Places of runs of the given sizes, one after the other."""
    import numpy as np

    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Unit vectors of labelled examples: postings of rare terms, and blocks of common ones with their greatest weights."""

    def __init__(self, ids, labels, rows, idf, block: int = 512, common: float = 1 / 16):
        import numpy as np

        self.idf = idf
        sizes = np.array([len(t) for t, _ in rows], np.int64)
        terms = np.concatenate([np.empty(0, np.int32), *[np.asarray(t, np.int32) for t, _ in rows]])
        weights = np.concatenate([np.empty(0, np.float32), *[self.weigh(t, c).astype(np.float32) for t, c in rows]])
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
        held = np.bincount(terms, minlength=len(idf))
        often = held > common * len(rows)
        self.column = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        shared = often[terms]
        self.common = np.zeros((len(rows), int(often.sum())), np.float32)
        self.common[owner[shared], self.column[terms[shared]]] = weights[shared]
        # Examples that share their heaviest common term lie together, which makes the bounds tight.
        heaviest = self.common.argmax(1) if often.any() else np.zeros(len(rows))
        order = np.lexsort((np.asarray(ids, np.int64), heaviest))
        self.common = self.common[order]
        self.ids = np.asarray(ids, np.int64)[order]
        self.labels = np.asarray(labels, float)[order]
        self.edges = np.arange(0, len(rows), block)
        self.most = np.maximum.reduceat(self.common, self.edges) if len(rows) else self.common
        place = np.empty(len(rows), np.int32)
        place[order] = np.arange(len(rows))
        by_term = np.flatnonzero(~shared)[np.argsort(terms[~shared], kind="stable")]
        self.owners, self.posted = place[owner[by_term]], weights[by_term]
        self.lengths = np.where(often, 0, held)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def __getstate__(self):
        import numpy as np

        at = np.flatnonzero(self.common).astype(np.uint32 if self.common.size < 1 << 32 else np.uint64)
        return self.__dict__ | {"common": (self.common.shape, at, self.common.ravel()[at])}

    def __setstate__(self, state):
        import numpy as np

        shape, at, weights = state["common"]
        self.__dict__.update(state, common=np.zeros(shape, np.float32))
        self.common.ravel()[at] = weights

    def weigh(self, terms, counts):
        import numpy as np

        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[np.asarray(terms, int)]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, terms, counts, k: int):
        """Exact cosines and places of the ``k`` nearest examples, nearest first; ties by place."""
        return self.nearest_of_all([(terms, counts)], k)[0]

    def nearest_of_all(self, rows, k: int) -> list[tuple]:
        """``nearest`` for several documents at once."""
        import numpy as np

        count = len(self.ids)
        k = min(k, count)
        if not k:
            return [(np.empty(0), np.empty(0, int))] * len(rows)
        cosines = np.empty((len(rows), count), np.float32)
        common = np.zeros((len(rows), self.common.shape[1]), np.float32)
        for i, (terms, counts) in enumerate(rows):
            terms = np.asarray(terms, int)
            weights = self.weigh(terms, counts)
            lengths = self.lengths[terms]
            at = _runs(self.begins[terms], lengths)
            cosines[i] = np.bincount(self.owners[at], self.posted[at] * np.repeat(weights, lengths), count)
            often = self.column[terms] >= 0
            common[i, self.column[terms[often]]] = weights[often]
        # Common terms only add, so the k-th best without them is a lower bound of the k-th best.
        least = np.partition(cosines, count - k, axis=1)[:, count - k]
        bound = np.maximum.reduceat(cosines, self.edges, axis=1) + common @ self.most.T
        for b, start in enumerate(self.edges):
            block = slice(start, self.edges[b + 1] if b + 1 < len(self.edges) else count)
            open_ = np.flatnonzero(bound[:, b] >= least - 1e-5)
            cosines[open_, block] += common[open_] @ self.common[block].T
        least = np.partition(cosines, count - k, axis=1)[:, count - k]
        out = []
        for own, low in zip(cosines, least):
            place = np.flatnonzero((own >= low - 1e-6) & (own > 0))
            best = np.round(own[place].astype(float), 6)
            keep = np.lexsort((place, -best))[:k]
            out.append((best[keep], place[keep]))
        return out


def choose_examples(docs: DataFrame, labelled: DataFrame, example_bytes: int) -> DataFrame:
    """``doc_id, label`` of labelled documents with about ``example_bytes`` of text, chosen by a hash of their ids."""
    labels = labelled.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").cast("int").alias("label"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 100  # so that empty texts are bounded too
    known = materialize(docs.select("doc_id", size.alias("size")).join(labels, "doc_id"), "labelled-sizes")
    total = known.agg(F.sum("size")).first()[0] or 1
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    return known.where(place < F.lit(int(example_bytes / total * (1 << 20)))).select("doc_id", "label").distinct()


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, neighbours: int = 15, example_bytes: int = 12 << 20, prior_votes: float = 0.5
) -> DataFrame:
    """``doc_id, score, evidence`` for all documents from the labelled ones (doc_id, label 0 or 1).

    The index is made of labelled documents with about ``example_bytes`` of text.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = F.broadcast(materialize(choose_examples(docs, labelled, example_bytes), "examples"))  # bounded by example_bytes
    terms, factor = label_terms(docs.join(chosen, "doc_id").select("doc_id", "label", "text"))
    vecs = materialize(vectors(docs, terms), "term-vectors")
    idf = (np.log((1 + vecs.count()) / (1 + document_frequencies(vecs, len(terms)))) + 1) * factor
    found = vecs.join(chosen, "doc_id").select("doc_id", "label", "terms", "counts").toArrow().combine_chunks()
    base = float(np.mean(found["label"].to_numpy())) if len(found) else 0.0
    found = found.filter(pc.greater(pc.list_value_length(found["terms"]), 0)).sort_by("doc_id")
    rows = [(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(found["terms"], found["counts"])]
    index = BlockMaxIndex(found["doc_id"].to_numpy(), found["label"].to_numpy(), rows, idf)
    del found, rows, terms
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches):
        near = shared.value
        for batch in (whole.slice(i, 256) for whole in batches for i in range(0, whole.num_rows, 256)):
            rows = [(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(batch.column(1), batch.column(2))]
            found = iter(near.nearest_of_all([x for x in rows if len(x[0])], neighbours))
            scores, evidence = [], []
            for terms, _ in rows:
                cosine, place = next(found) if len(terms) else (np.empty(0), np.empty(0, int))
                scores.append(float((cosine @ near.labels[place] + prior_votes * base) / (cosine.sum() + prior_votes)))
                evidence.append(near.ids[place].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    return vecs.mapInArrow(vote, "doc_id long, score double, evidence array<long>")
