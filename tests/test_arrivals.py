"""Payload items by their parsers, partial catalog loads, arriving payloads and labels, memo snapshots, page paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandlab.functions.html import PageIndex, follow_path
from demandlab.operators import changes as ch
from demandlab.plans import board, demand, memo
from demandlab.session import current_table, write_table
from demandlab.sources import tables
from demandlab.streaming import fetches, frames

# Made-up payloads with comments, sections, entities, encodings and repeated keys.
XML = [
    "<r><!-- <item><code>no</code></item> --><item><code>1</code></item></r>".encode(),
    "<r><item><name><![CDATA[<a> & b]]></name></item><item/></r>".encode(),
    "<!DOCTYPE r [<!ENTITY own 'x&#45;y'>]><r><item><name>&own;&amp;</name></item></r>".encode(),
    "<?xml version='1.0' encoding='utf-16'?><r><item><name>한</name></item></r>".encode("utf-16"),
    "<?xml version='1.0' encoding='iso-8859-1'?><r><item><name>é</name></item></r>".encode("latin-1"),
    b"<r><item></r>",
]
JSON = [
    b'{"response": {"body": {"items": [{"id": 1, "id": 2}, {"note": "n"}]}}}',
    b'{"response": {"body": {"items": [{"id": NaN}]}}}',
    b'{"response": {"body": {"items": {"id": 1}}}}',
]


def test_partitioned_tables_without_rows(spark):
    empty = spark.createDataFrame([], "a string, b int, c long")
    assert write_table(empty, spark, "no_rows", ["a"]).columns == ["a", "b", "c"]
    assert current_table(spark, "no_rows").count() == 0


def test_forecast_without_sales(spark, tmp_path, sf001):
    for name in ("actual_sales", "promotions"):
        table = tables.read_table(spark, sf001, name)
        (table.limit(0) if name == "actual_sales" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert demand.demand_forecast(spark, str(tmp_path)).count() == 0


def test_hourly_counts_in_any_order(spark, tmp_path, sf001):
    payloads = tables.read_table(spark, sf001, "payloads")
    wanted = {(r.hour, r.folder): (r.fetches, r.failures) for r in fetches.hourly_counts(payloads).collect()}
    source, home = str(tmp_path / "in"), str(tmp_path / "home")
    for part in (1, 0):
        payloads.where(F.col("payload_id") % 2 == part).write.mode("append").parquet(source)
        got = fetches.run_hourly_counts(spark, source, home)
    assert {(r.hour, r.folder): (r.fetches, r.failures) for r in got.collect()} == wanted
    assert got.agg(F.sum("fetches")).first()[0] == payloads.count()


def test_labels_match_frames_whichever_comes_first(spark, tmp_path, sf001):
    from demandlab.plans.images import load_model

    images, labels = (tables.read_table(spark, sf001, x) for x in ("image_files", "frame_labels"))
    model, home = load_model(spark, sf001), str(tmp_path / "home")
    paths = [str(tmp_path / x) for x in ("frames", "labels")]
    images.limit(0).write.parquet(paths[0])
    for part in (0, 1):
        labels.where(F.col("file_id") % 2 == part).write.mode("append").parquet(paths[1])
        images.where(F.col("file_id") % 2 != part).write.mode("append").parquet(paths[0])
        got = frames.run_label_matches(spark, *paths, model, home)
    scored = frames.score_frames(images.where("path LIKE 'frames/%'"), model)
    wanted = {(r["class"], r.frames, r.correct) for r in frames.label_accuracy(scored, labels).collect()}
    counted = got.groupBy("class").agg(F.count("*").alias("frames"), F.count_if("correct").alias("correct")).collect()
    assert {tuple(r) for r in counted} == wanted and got.count() == got.select("file_id").distinct().count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_snapshot_changes_lead_from_old_to_new(spark, request, data):
    root = request.getfixturevalue(data)
    old, new = tables.read_table(spark, root, "posts").select("idx", "text"), memo.memo_apply_changes(spark, root)
    changes = ch.snapshot_changes(old, new)
    after = ch.apply_snapshot_changes(old, changes)
    assert after.exceptAll(new).count() == 0 and new.exceptAll(after).count() == 0
    assert ch.snapshot_changes(old, old).count() == 0
    swap = {"added": "removed", "removed": "added", "edited": "edited"}
    there = {(r.idx, swap[r.change], r.new_text, r.old_text) for r in changes.collect()}
    assert {tuple(r) for r in ch.snapshot_changes(new, old).collect()} == there


def test_edited_texts_are_compared_as_stored(spark):
    old = spark.createDataFrame([(1, None), (2, None), (3, "é"), (4, "a"), (5, "a")], "idx long, text string")
    new = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (4, "a "), (5, "a")], "idx long, text string")
    assert {r.idx for r in ch.snapshot_changes(old, new).collect()} == {2, 3, 4}


def test_child_paths():
    page = PageIndex(
        "<div id=Main><table><tr><td><a>not here</a></table></div><div id='main'>"
        "<TABLE><tbody><tr><td><div><a href='1'>x</a></div><td><a>y</a><tr><td><p><a>deeper</a></p><tr><td><div><a>z<a>w</a></table>"
        "<script><table><tbody><tr><td><a>no</a></script></div>"
    )
    text = lambda path: [page.text(i) for i in follow_path(page, "main", path)]
    assert text("table/tbody/tr/td/a") == ["y"]
    assert text("table/tbody/tr/td/div/a") == ["x", "zw"]
    assert text("table[1]/tbody/tr[3]/td[1]/div[1]/a[1]") == ["zw"] and text("table[2]/tbody") == []
    assert text("table/tr") == []


def test_posts_are_found_by_their_place(spark, sf001):
    got = board.board_path_elements(spark, sf001)
    posts = board.all_posts(spark, sf001)
    placed = got.where("path IN ('posts', 'other_links')").select("page_id", "href")
    assert placed.count() > 0 and posts.where("NOT notice").select("page_id", "href").exceptAll(placed).count() == 0
    third = got.where("path = 'third_row'").select("page_id", "href")
    assert third.exceptAll(got.where("path = 'posts'").select("page_id", "href")).count() == 0
