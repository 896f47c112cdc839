"""Extraction from pages, filing answers and report tables."""

from __future__ import annotations

import os
import tempfile
import xml.etree.ElementTree as ET

import pandas as pd
import pyarrow.parquet as pq
import pytest

from demandlab.functions import batches
from demandlab.functions.html import PageIndex, board_rows, select_values, table_cells
from demandlab.operators import pages as pg
from demandlab.plans import board, filings

# A made-up report page for the test: a header table, a unit table and a
# statement body with entities, nested tags, a suffix label and a repeated label.
REPORT = """<html><body><table><tbody><tr><td>(unit)</td></tr></tbody></table>
<table><thead><tr><th>item</th><th>now</th></tr></thead>
<tbody><tr><td>&nbsp;매출액</td><td>1,234, 567</td><td>9</td></tr>
<tr><td><b>영업</b>이익</td><td>(12)</td></tr>
<tr><td>자산총계 (주1)</td><td>5</td></tr>
<tr><td>매출액</td><td>999</td></tr>
<tr><td>부채총계<td>-</td></tr></tbody></table></body></html>"""


def test_table_cells_positions_and_text():
    cells = table_cells(PageIndex(REPORT))
    assert (0, 0, 0, 0, "(unit)") in cells
    assert (1, None, 0, 1, "now") in cells
    assert (1, 1, 0, 0, "매출액") in cells
    assert (1, 1, 0, 1, "1,234, 567") in cells
    assert (1, 1, 1, 0, "영업이익") in cells
    assert (1, 1, 4, 1, "-") in cells


def test_line_items(spark):
    pages = spark.createDataFrame([("20190401000001", REPORT), ("20190401000002", "<table><tbody></tbody></table>")],
                                  "rcp_no string, html string")
    cells = pg.html_cells(pages, "rcp_no")
    got = {(r.label, r.amount_text, r.amount) for r in pg.line_items(cells, filings.LINE_ITEM_LABELS).collect()}
    assert got == {("매출액", "1,234, 567", 1234567), ("영업이익", "(12)", None), ("부채총계", "-", None)}


# A made-up board page for the test: pinned notices, a script holding '</p>',
# a title with line breaks and an entity, and a last post without writer/date.
BOARD = """<html><head><script>var x='</p><a class="article">no</a>';</script></head><body>
<table><tbody>
<tr class="board-notice"><td><a class="article" href="/n/1">[공지] rules</a></td><td class="p-nick"><a>admin</a></td><td class="td_date">2019.01.02.</td></tr>
<tr><td><div><a class="article" href="/b/2">
    후기 &amp; tips 😀 </a></div></td><td class="p-nick">kim </td><td class="td_date">14:32</td></tr>
<tr><td><a class="article" href="/b/3">last&nbsp;one</a></td></tr>
</tbody></table><div class="ad">Buy <b>now</b></div></body></html>"""


def test_board_rows():
    rows = board_rows(PageIndex(BOARD))
    assert rows == [
        (1, "[공지] rules", "admin", "2019.01.02", "/n/1", True),
        (2, "후기 & tips 😀", "kim", "14:32", "/b/2", False),
        (3, "lastone", None, None, "/b/3", False),
    ]
    page = PageIndex(BOARD)
    assert select_values(page, "div.ad") == ["Buy now"]
    assert select_values(page, "a.article@href") == ["/n/1", "/b/2", "/b/3"]


def test_board_posts_csv_round_trip(spark):
    from demandlab.session import enable_legacy_charsets

    pages = spark.createDataFrame([(1, BOARD.replace("rules", "똠방"))], "page_id bigint, html string")
    posts = pg.board_posts(pages)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "posts")
    board.write_posts_csv(posts, out)
    enable_legacy_charsets(spark)
    back = spark.read.option("header", True).option("encoding", "MS949").csv(out).collect()
    titles = sorted(r.title for r in back)
    assert "[공지] 똠방" in titles
    assert "후기 & tips ?" in titles


def test_board_queries_on_tables(spark, odd):
    posts = board.board_posts(spark, odd)
    kw = board.board_posts_keyword(spark, odd)
    assert kw.exceptAll(posts).count() == 0
    assert all("후기" in r.title for r in kw.collect())
    latest = board.board_latest_posts(spark, odd)
    assert latest.count() == latest.select("href").distinct().count()
    assert latest.where("title LIKE '[공지]%'").count() == 0


def test_filing_index_matches_plain_parse(spark, odd):
    frame = pq.read_table(os.path.join(odd, "filing_responses.parquet")).to_pandas()
    best = {}
    for _, r in frame.iterrows():
        root = ET.fromstring(r.body)
        if root.findtext("err_code") != "000":
            continue
        for el in root.findall("list"):
            rec = tuple((el.find(f).text or "") if el.find(f) is not None else None for f in filings.FILING_FIELDS)
            rank = (r.requested_at, r.page_no)
            key = rec[4]
            if key not in best or rank > best[key][0]:
                best[key] = (rank, rec)
    expected = sorted(v[1] for v in best.values())
    got = sorted(tuple(r) for r in filings.filing_index(spark, odd).collect())
    assert got == expected


def test_metric_trend_example(spark):
    hist = spark.createDataFrame(
        [("c", "매출액", 2017, 1000), ("c", "매출액", 2018, 1200), ("c", "매출액", 2019, 1700),
         ("c", "영업이익", 2019, 5), ("c", "영업이익", 2019, 7)],
        "code string, label string, year int, amount bigint",
    )
    rows = filings.linear_trend(hist).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.n, round(r.slope, 6), round(r.intercept, 3), round(r.r2, 6)) == (3, 350.0, -705000.0, 0.942308)


def test_report_viewer_params_law(spark, odd):
    rows = filings.report_viewer_params(spark, odd).collect()
    assert rows and all(r.url_rcp_no == r.rcp_no for r in rows)


def test_writer_activity_uses_utc_fetch_day(spark):
    import datetime as dt

    posts = spark.createDataFrame(
        [("b", "kim ", "14:32", dt.datetime(2019, 8, 5, 23, 30, tzinfo=dt.timezone.utc)),
         ("b", "kim", "2019.08.01", dt.datetime(2019, 8, 6, 1, 0, tzinfo=dt.timezone.utc)),
         ("b", None, "2019.08.02", dt.datetime(2019, 8, 6, 1, 0, tzinfo=dt.timezone.utc))],
        "board string, writer string, date string, fetched_at timestamp",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        rows = pg.writer_activity(posts).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.writer, r.posts, r.first_day, r.last_day) for r in rows] == [
        ("kim", 2, dt.date(2019, 8, 1), dt.date(2019, 8, 5))
    ]


@pytest.mark.parametrize(
    "parse",
    [
        pg.board_lists,
        lambda pages: pg.html_cells(pages, "page_id"),
        lambda pages: pg.select_elements(pages, "page_id", ["td"]),
        lambda pages: pg.path_elements(pages, "page_id", "list", {"cells": "tr/td"}),
    ],
)
def test_parsing_holds_few_pages_at_a_time(spark, monkeypatch, parse):
    pages = spark.createDataFrame([], "page_id long, html string")
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, run, schema: run)
    html = '<table id="list"><tr><td>a</td></tr></table>'
    pieces = list(parse(pages)(iter([pd.DataFrame({"page_id": range(1000), "html": html})])))
    assert max(map(len, pieces)) <= batches.ROWS
    assert pd.concat(pieces)["page_id"].tolist() == list(range(1000))
