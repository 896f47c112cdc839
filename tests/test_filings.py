"""Ratios, document links and report history on small made-up pages and amounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandlab.functions import text
from demandlab.operators import pages as pg
from demandlab.plans import filings


def test_financial_ratios(spark):
    means = spark.createDataFrame(
        [("000001", 2017, "매출액", 1000.0), ("000001", 2018, "매출액", 1200.0), ("000001", 2018, "영업이익", 300.0),
         ("000001", 2020, "매출액", 600.0), ("000001", 2020, "부채총계", 50.0), ("000001", 2020, "자본총계", 0.0),
         ("000002", 2018, "매출액", 0.0), ("000002", 2018, "당기순이익", 5.0), ("000002", 2019, "매출액", 7.0)],
        "code string, year int, label string, mean_amount double",
    )
    got = {(r["code"], r["year"]): tuple(r)[2:] for r in filings.financial_ratios(means).collect()}
    assert got.pop(("000001", 2018)) == pytest.approx((1200.0, 0.2, 0.25, None, None))
    assert got == {
        ("000001", 2017): (1000.0, None, None, None, None),
        ("000001", 2020): (600.0, None, None, None, None),
        ("000002", 2018): (0.0, None, None, None, None),
        ("000002", 2019): (7.0, None, None, None, None),
    }


def test_document_links(spark):
    page = '<div><a class="tool" onclick="{}">x</a><a class="tool" onclick="openPdfDownload(\'1\', \'2\')">y</a></div>'
    pages = spark.createDataFrame(
        [("a", page.format("openPdfDownload('0012',   '0345')")), ("b", page.format("printReport()")),
         ("c", page.format("openPdfDownload('12', '3x')")), ("d", page.format("openPdfDownload('', '3')")), ("e", None)],
        "rcp_no string, html string",
    )
    got = {r["rcp_no"]: (r["dcm_no"], r["document_url"]) for r in filings.document_links(pages, "v").collect()}
    assert got.pop("a") == ("0345", "v?rcpNo=a&dcmNo=0345&eleId=11")
    assert got == {k: (None, None) for k in "bcde"}


def test_history_holds_line_items_of_annual_reports_only(spark, odd):
    annual = filings.annual_report_index(spark, odd)
    want = annual.join(filings.report_line_items(spark, odd), "rcp_no").select("code", "rcp_no", "label", "amount")
    got = filings.metric_history(spark, odd).select("code", "rcp_no", "label", "amount")
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cells_end_at_the_next_cell(spark):
    pages = spark.createDataFrame([(1, "<table><tr><td><b>a<td>1<tr><td>c</table>")], "id int, html string")
    assert [r["text"] for r in pg.html_cells(pages, "id").orderBy("row_no", "col_no").collect()] == ["a", "1", "c"]


def test_restatements_pair_a_year_with_the_next_report(spark):
    row = "<tr><td>매출액</td><td>{}</td><td>{}</td></tr>"
    page = "<table><tbody><tr><td>x</td></tr></tbody><tbody>{}</tbody></table>"
    bodies = {
        "20170301000001": row.format("5", "1"),  # an earlier report of the year doesn't count
        "20170401000001": row.format("1,000", "-") + row.format("7", "7"),
        "20180401000001": row.format("0", "900"),
        "20190401000001": row.format("50", "3"),
        "20210401000001": row.format("60", "55"),  # a missing year is not skipped over
    }
    pages = spark.createDataFrame([(k, page.format(v)) for k, v in bodies.items()], "rcp_no string, html string")
    reports = pages.select("rcp_no", F.lit("000001").alias("code"))
    items = pg.line_items(pg.html_cells(pages, "rcp_no"), ["매출액"], amount_cols={"current": 1, "prior": 2})
    got = filings.restatements(reports, items).orderBy("year").collect()
    assert [tuple(r) for r in got] == [
        ("000001", "매출액", 2017, "20170401000001", "20180401000001", 1000, 900, -0.1),
        ("000001", "매출액", 2018, "20180401000001", "20190401000001", 0, 3, None),
    ]


def test_yearly_mean_counts_reports_and_skips_unread_amounts(spark):
    history = spark.createDataFrame(
        [("1", "a", 2017, 10), ("1", "a", 2017, 20), ("1", "a", 2017, None), ("1", "a", 2018, None)],
        "code string, label string, year int, amount long",
    )
    got = {(r["code"], r["label"], r["year"]): (r["mean_amount"], r["reports"]) for r in filings.yearly_mean(history).collect()}
    assert got == {("1", "a", 2017): (15.0, 3), ("1", "a", 2018): (None, 1)}


def test_annual_reports_need_a_listed_company_and_a_body(spark):
    companies = spark.createDataFrame([("000001", "n"), ("000002", "m")], "code string, name string")
    found = spark.createDataFrame(
        [("000001", "사업보고서 (2016.12)", "20170401000001", "20170401"), ("000001", "사업보고서 (2010.12)", "20110401000001", "20110401"),
         ("000001", "분기보고서 (2017.03)", "20170501000001", "20170501"), ("000002", "사업보고서 (2016.12)", "20170401000002", "20170401"),
         ("000003", "사업보고서 (2016.12)", "20170401000003", "20170401")],
        "crp_cd string, rpt_nm string, rcp_no string, rcp_dt string",
    )
    bodies = found.where("rcp_no <> '20170401000002'").select("rcp_no", F.lit("v").alias("viewer_url"))
    got = filings.annual_reports(companies, found, bodies).select("code", "name", "rcp_no").collect()
    assert [tuple(r) for r in got] == [("000001", "n", "20170401000001")]


def test_annual_reports_of_listed_companies(spark):
    companies = spark.createDataFrame([("000001", "One"), ("000002", "Two")], "code string, name string")
    found = [("1", "000001", "사업보고서 (2017.12)", "20180401"), ("2", "000001", "반기보고서", "20180801"), ("3", "000002", "사업보고서", "20111231"),
             ("4", "000009", "사업보고서", "20180401"), ("5", "000002", "[정정]사업보고서", "20180401"), ("6", "000002", "사업보고서", "20120101"),
             ("7", "000002", "사업보고서", "20190401"), ("8", None, None, None)]
    filed = spark.createDataFrame(found, "rcp_no string, crp_cd string, rpt_nm string, rcp_dt string")
    bodies = spark.createDataFrame([(str(i), f"v{i}") for i in range(1, 7)], "rcp_no string, viewer_url string")
    got = filings.annual_reports(companies, filed, bodies).collect()
    assert sorted(map(tuple, got)) == [
        ("000001", "One", "1", "사업보고서 (2017.12)", "20180401", "v1"),
        ("000002", "Two", "6", "사업보고서", "20120101", "v6"),
    ]


def test_history_has_the_year_of_receipt(spark, odd):
    history = filings.metric_history(spark, odd).select("rcp_no", "year").distinct().collect()
    assert history and all(r["year"] == int(r["rcp_no"][:4]) for r in history)


def test_listing_queries(spark):
    market, code = next(iter(text.MARKET_CODES.items()))
    companies = spark.createDataFrame([(f" {market.upper()} ",), ("elsewhere",), ("elsewhere",)], "market string")
    got = {(r["market"].strip(), r["delisted"]): r["query"] for r in filings.market_listing_queries(companies).collect()}
    known = f"method=download&marketType={code}"
    assert got == {
        (market.upper(), True): known,
        (market.upper(), False): f"{known}&searchType=13",
        ("elsewhere", True): "method=download",
        ("elsewhere", False): "method=download&searchType=13",
    }
