"""Ranked search, source mixing and token alignment against plain versions on made-up documents."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from demandlab.llm import alignment, mixture, search
from demandlab.llm.pieces import read_model

SCHEMA = "doc_id long, text string, source string, rank int, m double, words string"
BIG = 1152921504606846977


def made_up(count: int = 90) -> list[tuple]:
    """Texts with copies, reordered copies, nulls, odd characters, a long text and a text without spaces."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß한Z7") for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(count)]
    for i in range(0, count, 3):
        texts[i] = " ".join(sorted(texts[0].split(), key=lambda _: rng.random()))
    texts[4:12] = [None, "", " \n\t ", "it's <|endoftext|> 's  x y", "low ▁ line", "　é\x00 z", "ab" * 900, " ".join(texts[1:4] * 40)]
    return [(i * 2, x, f"s{i % 4}" if i % 9 else None, 1, None, "clash") for i, x in enumerate(texts)] + [(BIG, texts[1], "s1", 1, None, "")]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_ranking(rows, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = lambda text: term.findall((text or "").translate(lower))
    bags = [(doc_id, Counter(found(text))) for doc_id, text, *_ in rows if found(text)]
    n, total = len(bags), sum(sum(x.values()) for _, x in bags)
    df = Counter(w for _, x in bags for w in x)
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // total
            weigh = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
            score = sum(weigh(w) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in found(text) if bag[w])
            if score > 0:
                scores.append((-score, doc_id))
        out[item_id] = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 22, 300])
def test_ranking_equals_scoring_every_document(spark, docs, rows, block_bytes):
    items = [(f"i{i}", " ".join((x[1] or "").split()[:12])) for i, x in enumerate(rows[:20])] + [("none", "?!"), ("null", None)]
    table = spark.createDataFrame(items + items[:2], "item_id string, text string")
    got = defaultdict(list)
    for r in search.ranked_search(docs, table, top=7, block_bytes=block_bytes).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert dict(got) == {k: v for k, v in plain_ranking(rows, items, 7).items() if v}


def test_ranking_of_empty_tables(spark, docs, empty):
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search.ranked_search(empty, items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0


def plain_targets(sizes: dict, weights, share, most):
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weigh = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weigh[x] for x in open_)
        full = {x for x in open_ if level * weigh[x] > most * sizes[x]}
        if not full:
            return target | {x: level * weigh[x] for x in open_}
        target |= {x: most * sizes[x] for x in full}
        left -= sum(most * sizes[x] for x in full)
        open_ -= full
    return target


def test_mix_reaches_its_targets(spark, docs):
    many = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.expr("array_join(sequence(1, 1 + cast(pmod(xxhash64(id), 40) AS int)), ' ')").alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 > 2, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
    )
    for table, near in ((many, 0.005), (docs, 0.25)):
        got = mixture.mix_sources(table).toPandas()
        sizes = {r.source: r.n for r in table.groupBy("source").agg(F.sum(F.size(F.expr("regexp_extract_all(coalesce(text, ''), '[^\\\\s\\\\x0B]+', 0)"))).alias("n")).collect()}
        wanted = plain_targets(sizes, (3, 1, 2), 1.5, 2)
        assert len(got) == table.count() and got["copies"].between(0, 2).all()
        for source, part in got.groupby("source", dropna=False):
            source = source if isinstance(source, str) else None
            assert part["target"].iloc[0] == pytest.approx(wanted[source])
            assert part["source_size"].iloc[0] == part["size"].sum() == sizes[source]
            assert (part["copies"] * part["size"]).sum() == pytest.approx(wanted[source], abs=near * sizes[source])
        again = mixture.mix_sources(table.repartition(7)).toPandas()
        assert sorted(zip(got["doc_id"], got["copies"])) == sorted(zip(again["doc_id"], again["copies"]))


def test_every_document_has_the_same_chance_in_a_source(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 2 == 0, "x").alias("source"))
    got = mixture.mix_sources(table, weights=(1, 1), share=0.5).toPandas()
    low = got[got["doc_id"] < 2000]["copies"].sum()
    assert got["copies"].sum() == 2000 and abs(low - 1000) < 100


def test_mix_of_odd_tables(spark, empty):
    assert mixture.mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, "", "a"), (None, " ", "a")], "doc_id long, text string, source string")
    assert [r.copies * r.size for r in mixture.mix_sources(blank).collect()] == [0, 0, 0]


def plain_alignment(rows, folder):
    """Groups of every document by the libraries' own encoders, whole texts at once."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    raw_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    raw_b = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for _, text, *_ in rows:
        groups = []
        whole = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if text and b"".join(map(raw_a, a)) == b"".join(map(raw_b, b)) == whole:
            own_a, own_b, size_a, size_b = [], [], 0, 0
            a, b = a[::-1], b[::-1]
            while a or b:
                if size_a <= size_b:
                    own_a.append(a.pop())
                    size_a += len(raw_a(own_a[-1]))
                else:
                    own_b.append(b.pop())
                    size_b += len(raw_b(own_b[-1]))
                if size_a == size_b:
                    groups.append((own_a, own_b))
                    own_a, own_b = [], []
        out.append(groups)
    return out


@pytest.mark.parametrize("range_bytes", [1 << 16, 50])
def test_alignment_equals_whole_text_alignment(docs, rows, range_bytes):
    folder = os.environ["TOKENIZER_DIR"]
    specs = [read_model(os.path.join(folder, x)) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r.doc_id: r for r in alignment.align_tokens(docs, *specs, range_bytes=range_bytes).collect()}
    wanted = plain_alignment(rows, folder)
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in wanted]
    held = Counter(pair for x in links for pair in x)
    best: dict = {}
    for (a, _), count in held.items():
        best[a] = max(best.get(a, 0), count)
    assert len(got) == len(rows)
    for (doc_id, *_), groups, own in zip(rows, wanted, links):
        r = got[doc_id]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
        assert r.n_links == sum(own.values()) and r.count_sum == sum(n * held[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if held[p] == best[p[0]])


def test_fragments_join_in_any_grouping():
    import numpy as np

    rng = np.random.default_rng(1)
    a_ends, b_ends = (np.unique(np.r_[rng.integers(1, 400, 150), 400]) for _ in range(2))
    a, b = np.arange(len(a_ends)), np.arange(len(b_ends))
    whole = alignment.fragment(a, a_ends, b, b_ends)
    edges = np.arange(0, 401, 16)
    parts = []
    for low, high in zip(edges, edges[1:]):
        x, y = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
        parts.append(alignment.fragment(a[x], a_ends[x], b[y], b_ends[y]))
    left = alignment.joined([alignment.joined(parts[:9]), alignment.joined(parts[9:])])
    right = alignment.joined([parts[0], alignment.joined([alignment.joined(parts[1:20]), *parts[20:]])])
    for got in (left, right):
        assert all(np.array_equal(x, y) for x, y in zip(got, whole))


def test_alignment_of_an_empty_table(empty):
    folder = os.environ["TOKENIZER_DIR"]
    specs = [read_model(os.path.join(folder, x)) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokens(empty, *specs).count() == 0
