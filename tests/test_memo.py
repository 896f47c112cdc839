"""Memo changes against a plain sequential simulation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from demandlab.operators import changes as ch
from demandlab.plans import memo as plan
from demandlab.sources import tables
from demandlab.streaming.memo import add_batch, run_change_stream

SNAP = "idx bigint, text string"
CHANGES = "change_id bigint, op string, idx bigint, text string, changed_at timestamp"


def simulate(posts, changes):
    """Apply changes one by one in change_id order, the slow obvious way."""
    table = dict(posts)
    next_id = max(table, default=0)
    seen = set()
    for row in sorted(set(changes), key=lambda r: r[0]):
        if row in seen:
            continue
        seen.add(row)
        cid, op, idx, text = row[:4]
        op = (op or "").strip().lower()
        if op == "insert":
            next_id += 1
            table[next_id] = text
        elif op == "update" and idx in table:
            table[idx] = text
        elif op == "delete" and idx in table:
            del table[idx]
    return sorted(table.items())


def test_worked_example(spark):
    posts = spark.createDataFrame([(1, "a"), (2, "b")], SNAP)
    changes = spark.createDataFrame(
        [(1, "insert", None, "c", None), (2, " Update", 2, "z", None), (3, "update", 9, "q", None),
         (4, "DELETE", 1, None, None), (5, "delete", 8, None, None)],
        CHANGES,
    )
    got = sorted(tuple(r) for r in ch.apply_changes(posts, changes).collect())
    assert got == [(2, "z"), (3, "c")]


def test_insert_then_update_and_delete_of_new_ids(spark):
    posts = spark.createDataFrame([(5, "a")], SNAP)
    changes = spark.createDataFrame(
        [(1, "update", 6, "early", None), (2, "insert", None, "n1", None), (3, "insert", None, "n2", None),
         (4, "update", 6, "late", None), (5, "delete", 7, None, None), (6, "update", 7, "gone", None),
         (7, "update", 5, None, None), (7, "update", 5, None, None), (8, "noop", 5, "x", None)],
        CHANGES,
    )
    got = sorted(tuple(r) for r in ch.apply_changes(posts, changes).collect())
    assert got == [(5, None), (6, "late")]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_whole_tables_match_simulation(spark, sf001, odd):
    for root in (sf001, odd):
        posts = tables.read_table(spark, root, "posts")
        changes = tables.read_table(spark, root, "post_changes").select("change_id", "op", "idx", "text", "changed_at")
        expected = simulate(_rows(posts), _rows(changes))
        got = sorted(_rows(ch.apply_changes(posts, changes)), key=lambda r: r[0])
        assert got == expected
        inserted = _rows(ch.insert_rows(posts, changes).join(posts, "idx", "left_anti"))
        top = max(r[0] for r in _rows(posts))
        assert sorted(r[0] for r in inserted) == list(range(top + 1, top + 1 + len(inserted)))


def test_stream_in_any_file_order_with_restarts(spark, odd):
    posts = tables.read_table(spark, odd, "posts")
    changes = tables.read_table(spark, odd, "post_changes").select("change_id", "op", "idx", "text", "changed_at")
    expected = simulate(_rows(posts), _rows(changes))
    scratch = tempfile.mkdtemp(prefix="memo-stream-")
    src, home = os.path.join(scratch, "source"), os.path.join(scratch, "home")
    for i in (2, 0, 1):
        part = changes.where(F.pmod(F.xxhash64("change_id"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
        got = run_change_stream(spark, posts, os.path.join(src, "*"), home, batch_bytes=1)
    assert sorted(_rows(got), key=lambda r: r[0]) == expected
    add_batch(home, changes.where("change_id % 2 = 0"))  # a batch replayed after a failure
    rerun = run_change_stream(spark, posts, os.path.join(src, "*"), home)
    assert sorted(_rows(rerun), key=lambda r: r[0]) == expected


def test_receipts_of_small_batch(spark):
    posts = spark.createDataFrame([(1, "a")], SNAP)
    changes = spark.createDataFrame(
        [(1, "delete", 1, None, None), (2, "update", 1, "x", None), (3, " Insert", None, "b", None),
         (4, "update", 2, "b", None), (4, "update", 2, "b", None), (5, "delete", 2, None, None),
         (6, "delete", 2, None, None), (7, "merge", 2, None, None), (8, "update", None, "q", None)],
        CHANGES,
    )
    assert sorted(_rows(ch.change_receipts(posts, changes))) == [
        (1, "delete", 1, "applied"), (2, "update", 1, "no_target"), (3, "insert", 2, "applied"),
        (4, "update", 2, "applied"), (5, "delete", 2, "applied"), (6, "delete", 2, "no_target"),
        (7, "merge", 2, "unknown_op"), (8, "update", None, "no_target"),
    ]


def test_receipts_account_for_every_row(spark, sf001, odd):
    for root in (sf001, odd):
        got = plan.memo_change_receipts(spark, root)
        assert got.count() == tables.read_table(spark, root, "post_changes").select("change_id").distinct().count()
        done = {r[0]: r[1] for r in got.where("outcome = 'applied'").groupBy("op").count().collect()}
        rows = tables.read_table(spark, root, "posts").count() + done["insert"] - done["delete"]
        assert rows == plan.memo_apply_changes(spark, root).count()
