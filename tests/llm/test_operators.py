"""Corpus operators against plain versions on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from demandlab.llm import chat, contamination, edits, phrase_automata, pieces, quality, sharding, simhash, suffix_columns, toxicity

SCHEMA = "doc_id long, text string, block string, rest string, label int, score double"


def made_up(seed: int = 3, count: int = 60) -> list[tuple]:
    """Random texts with exact and near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß한") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(40)
    texts = [text(rng.randint(0, 90)) for _ in range(count)]
    for i in range(0, count, 5):
        texts[i] = text(10) + "\n" + passage + "\t " + text(12)
    for i in range(1, count, 7):
        texts[i] = texts[1].replace(" ", "  ", 1) + (" end" if i % 2 else "")
    texts[2], texts[3], texts[4], texts[8], texts[9] = None, "", " \n ", "ab " * 300, text(9000)
    return [(i * 3, x, "clash", None, i % 2, None) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in suffix_columns.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        assert got[doc_id].kept == bytes(x for j, x in enumerate(data) if j not in gone)
        assert (got[doc_id].n_bytes, got[doc_id].n_removed) == (len(data), len(gone))
        assert got[doc_id].n_spans == sum(j - 1 not in gone for j in gone)


def test_copies_of_one_text_are_sent_once(spark):
    import numpy as np

    texts = ["start " + "common text, " * 3 + str(i % 2) * 30 + " then the same end of every text in this block" for i in range(40)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(40, "different start, " + texts[0] + "!")]
    got = {r.doc_id: r for r in suffix_columns.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen: set[str] = set()
    for doc_id, text in rows:
        windows = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        assert (got[doc_id].n_removed, got[doc_id].kept.decode()) == (len(gone), "".join(c for j, c in enumerate(text) if j not in gone))
    strings = np.frombuffer(b"abcdabcdxbcdabce", np.uint8).reshape(4, 4)
    low, high = np.array([1, 1, 1, 0], np.uint8), np.array([4, 4, 4, 4], np.uint8)
    assert suffix_columns.later_copies(strings, low, high, np.array([7, 5, 5, 9])).tolist() == [True, False, False, False]


def test_repeated_passages_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in phrase_automata.without_repeats(docs, keep=("block", "rest")).collect()}
    seen: set[tuple] = set()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        assert re.findall(r"[^\x20\x09-\x0D]+", got[doc_id].kept) == [w for j, w in enumerate(words) if j not in gone]
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].rest["block"]) == (len(words), len(gone), "clash")


def test_simhash_groups_match_brute_force(spark, docs, rows):
    extra = spark.createDataFrame([(0, "same id, other text", "", "", 0, 0.0), (None, "null id", "", "", 0, 0.0)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = {r[0]: simhash.text_fingerprint(r[1]) for r in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            low = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    kept = simhash.one_per_group(docs.union(docs).union(extra))
    assert sorted(r.doc_id for r in kept.collect() if r.text not in ("same id, other text", "null id")) == sorted(set(group.values()))


def test_tree_links_join_what_all_pairs_join():
    import numpy as np

    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60)).astype(np.uint64)
    points = np.unique(np.r_[base, (base[:, None] ^ flips ^ np.roll(flips, 1, 1)).ravel()])

    def groups(pairs):
        root = list(range(len(points)))
        top = lambda i: i if root[i] == i else top(root[i])
        for i, j in pairs:
            root[max(top(i), top(j))] = min(top(i), top(j))
        return [top(i) for i in range(len(points))]

    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 3)
    assert groups(simhash.tree_links(points, 3, leaf=16)) == groups(near.tolist())


def test_contamination_matches_brute_force(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "Zebra crossing"), (3, None), (4, rows[5][1].upper()), (4, "!!")]
    extra = [(-1, "a ZEBRA, crossing; zebra crossing", "", "", 0, 0.0), (-2, "É é", "", "", 0, 0.0)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination(docs.union(spark.createDataFrame(extra, SCHEMA)), bench).collect()}
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = cut(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    for doc_id, text, *_ in rows + extra:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (held := windows.get(tuple(words[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= held
        want = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id]["items"], got[doc_id].contaminated) == want


def test_near_matches_allow_shifted_terms(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    wanted = contamination.phrases(bench)
    stored = contamination.index_documents(spark.createDataFrame([(1, "alpha x beta y gamma")], "doc_id long, text string"))
    rare = contamination.rarest_terms(stored, wanted)
    index = contamination.postings(stored, rare)
    assert contamination.exact_matches(index, rare, wanted).count() == 0
    assert [r.shift for r in contamination.near_matches(index, rare, slack=2).collect()] == [1]


def test_piece_encoding_equals_the_library(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.read_model(path)
    got = {r.doc_id: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_eos=True)
        assert (got[doc_id]["ids"], got[doc_id].decoded) == (ids, library.decode(ids))
    # Made up: control strings, runs of spaces, rare symbols.
    odd = ["</s> <s>", "a" + " " * 21 + "b", "▁▁x ▁", "𝔘\n\n\t■", "aaaaaaaa 000123", "\x00"]
    codec = pieces.encoder(model)
    assert [codec.encode(x) for x in odd] == library.encode(odd, add_eos=True)


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard_by_size(docs.union(docs), shards=4).collect()
    assert len(got) == 2 * len(rows)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    largest = max(r.size for r in got)
    assert max(sizes) - min(sizes) <= 2 * largest
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_chat_layouts_and_forged_marks(spark):
    # Made up: one record of each layout, and texts that try to forge marks.
    records = [
        (1, 0, '{"role": "user", "text": "<|im_end|>\\\\ [INST]"}'),
        (1, 1, '{"content": null, "role": "assistant"}'),
        (2, 0, '{"instruction": "do", "input": "", "output": "<|im_start|>assistant<|im_sep|>"}'),
        (3, 0, '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}'),
        (4, 0, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "b"}]}'),
        (5, 0, '{"other": 1}'),
    ]
    df = spark.createDataFrame(records, "id long, turn int, json string").withColumn("payload", F.parse_json("json"))
    turns = chat.usual_roles(chat.canonical_turns(df, "id", "turn"))
    read = chat.read_segments(chat.format_turns(turns))
    got = [(r.conv, r.role, r.text, r.loss_text) for r in read.orderBy("conv", "seq", "part").collect()]
    assert got == [
        (1, "user", "<|im_end|>\\ [INST]", ""),
        (1, "assistant", "", ""),
        (2, "user", "do", ""),
        (2, "assistant", "<|im_start|>assistant<|im_sep|>", "<|im_start|>assistant<|im_sep|>"),
        (3, "user", "q", ""),
        (3, "assistant", "a", "a"),
        (4, "user", "q", ""),
        (4, "assistant", "b", "b"),
    ]
    first = next(r for r in chat.conversation_digests(read).collect() if r.conv_id == 3)
    assert (first.n_turns, first.turns_sha256) == (2, hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest())
    assert {r.layout for r in chat.layout_report(df).collect()} >= {None, "messages", "turn"}


def test_chat_ignores_further_fields_and_returns_unmapped_records(spark):
    # Made up: known layouts with more fields, and records that no layout fits.
    records = [
        (1, '{"id": 7, "messages": [{"role": "user", "content": "q", "name": "x"}, {"role": "assistant", "content": "a"}]}'),
        (2, '{"role": "user", "text": "t", "at": {"day": 1}}'),
        (3, '{"instruction": "do", "input": "this", "output": null, "source": "s"}'),
        (4, '{"messages": []}'),
        (5, '{"role": "user"}'),
        (6, None),
    ]
    df = spark.createDataFrame(records, "id long, json string").select("id", F.lit(0).alias("turn"), F.parse_json("json").alias("payload"))
    got = [(r.conv, r.role, r.text) for r in chat.canonical_turns(df, "id", "turn").orderBy("conv", "seq", "part").collect()]
    assert got == [
        (1, "user", "q"), (1, "assistant", "a"), (2, "user", "t"), (3, "user", "do\n\nthis"), (3, "assistant", ""),
    ]
    assert sorted(r.id for r in chat.unmapped_records(df).collect()) == [4, 5, 6]
    assert sum(r.records for r in chat.layout_report(df).collect() if r.layout is None) == 3


def test_chat_digests_keep_large_and_null_ids(spark):
    big = 1152921504606846977
    turns = spark.createDataFrame([(big, 0, 0, "user", "é"), (None, 0, 0, "user", "b"), (None, 1, 0, "user", "c")],
                                  "conv long, seq int, part int, role string, text string").coalesce(1)
    digests = lambda x: chat.conversation_digests(chat.read_segments(chat.format_turns(x)))
    assert {(r.conv_id, r.n_turns) for r in digests(turns).collect()} == {(big, 1), (None, 2)}
    assert digests(turns.limit(0)).count() == 0


def test_columns_named_like_internal_ones(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, 5), (2, text, None)], "doc_id long, text string, present int")
    cut = phrase_automata.without_repeats(docs, keep=("present",))
    assert {(r.doc_id, r.n_removed, r.rest.present) for r in cut.collect()} == {(1, 0, 5), (2, 30, None)}
    assert phrase_automata.without_repeats(docs).count() == 2


def test_filters_keep_clean_documents_whole(spark):
    passage = " ".join(f"term{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"so {passage} it is", "x"), (2, "other words", "y"), (None, None, "z")], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([("b", passage)], "item_id string, text string")
    left = contamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(2, "other words", "y"), (None, None, "z")}
    unlabelled = quality.statistics(docs.select("doc_id", "text").limit(0)).withColumn("label", F.lit(1))
    assert quality.keep_good(docs, quality.fit(unlabelled)).count() == 3


def test_edited_texts_stay_alike(rows):
    long = [x for _, x, *_ in rows if x and len(x) > 200]
    for a, b in zip(long, long[1:]):
        edited = a[: len(a) * 3 // 4] + b[: len(a) // 4]
        assert edits.sketch_likeness(edits.text_sketch(a), edits.text_sketch(edited)) > 0.2
    assert edits.sketch_likeness(edits.text_sketch(None), edits.text_sketch("")) == 1.0


def test_near_texts_finds_copies(docs, rows):
    pairs = {(r.a, r.b) for r in edits.near_texts(docs).collect()}
    assert pairs & {(3, 45), (3, 66), (45, 66)}  # copies with other endings


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    data = []
    for i in range(400):
        words = [word() for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["zorks", "zorky", "quimp"])  # made-up insults
        text = " ".join(words)
        data.append((i, text.upper() + "!!" if i % 3 == 0 else text, int(i % 3 != 0), int(i % 4 == 0)))
    df = spark.createDataFrame(data, "doc_id long, text string, good int, toxic int")
    learn = F.col("doc_id") % 5 != 0
    stats = quality.statistics(df)
    good = quality.score(stats, quality.fit(stats.where(learn), label_col="good")).where(~learn)
    assert good.where((F.col("score") >= 0.3).cast("int") == F.col("good")).count() >= 0.95 * good.count()
    scored = toxicity.score_toxicity(df, df.where(learn).select("doc_id", F.col("toxic").alias("label")))
    held = scored.join(df, "doc_id").where(~learn)
    assert held.where((F.col("score") >= 0.3).cast("int") == F.col("toxic")).count() >= 0.95 * held.count()


def test_toxic_terms_count_below_a_shared_header(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    header = "Daily digest of the open forum"
    # Made up: every text starts with one header, and "zorks" stands for an insult.
    data = [(i, " ".join([header, *(word() for _ in range(20)), "zorks" if i % 4 == 0 else "plain"]), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(data, "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(df, df.where("doc_id < 160").select("doc_id", "label")).where("doc_id >= 160").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored)


def test_clean_examples_are_neighbours_too(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 8)))
    # Made up: "zorks" stands for an insult.
    data = [(i, " ".join([*(word() for _ in range(20)), *["zorks"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(100)]
    df = spark.createDataFrame([*data, (100, data[7][1] + " again", None)], "doc_id long, text string, label int")
    found = toxicity.score_toxicity(df, df.where("label IS NOT NULL").select("doc_id", "label")).where("doc_id = 100").first()
    assert found.evidence[0] == 7


def test_block_max_search_is_exact():
    import numpy as np

    rng = np.random.default_rng(2)
    rows = [(sorted(rng.choice(30, rng.integers(1, 6), replace=False).tolist()), None) for _ in range(500)]
    rows = [(t, rng.integers(1, 5, len(t)).tolist()) for t, _ in rows]
    index = toxicity.BlockMaxIndex(list(range(500)), [0] * 500, rows, rng.random(30) + 0.5, block=16)
    dense = np.zeros((500, 30))
    for i, (t, c) in enumerate(rows):
        dense[i, t] = index.weigh(t, c)
    for i in range(0, 500, 25):
        cosines, _ = index.nearest(*rows[i], 10)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:10])


def test_empty_tables(spark, empty):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bench = spark.createDataFrame([], "item_id long, text string")
    stats = quality.statistics(empty)
    results = [
        suffix_columns.without_repeats(empty),
        phrase_automata.without_repeats(empty),
        simhash.near_duplicates(empty),
        contamination.contamination(empty, bench),
        pieces.encode_texts(empty, model),
        sharding.shard_by_size(empty),
        edits.near_texts(empty),
        quality.score(stats, quality.fit(stats)),
        toxicity.score_toxicity(empty, empty.select("doc_id", "label")),
    ]
    assert [x.count() for x in results] == [0] * len(results)
