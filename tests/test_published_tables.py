"""Result tables keep earlier versions; long runs of copies, odd payloads and pages read right."""

from __future__ import annotations

import pytest

from demandlab import session
from demandlab.functions.html import PageIndex
from demandlab.operators import rolling
from demandlab.plans import demand


def test_earlier_versions_stay_readable(spark):
    first = session.write_table(spark.range(3), spark, "versions_test")
    second = session.write_table(spark.range(5), spark, "versions_test")
    assert (first.count(), second.count(), session.current_table(spark, "versions_test").count()) == (3, 5, 5)


def test_failed_write_leaves_the_table(spark):
    session.write_table(spark.range(3), spark, "failing_test")
    with pytest.raises(Exception):
        session.write_table(spark.range(3).selectExpr("raise_error('made to fail') AS x"), spark, "failing_test")
    assert session.current_table(spark, "failing_test").count() == 3


def test_repeat_rows_over_several_chunks(spark):
    counts = {"a": 3 * rolling.CHUNK + 1, "b": rolling.CHUNK, "c": 1, "d": 0}
    df = spark.createDataFrame(list(counts.items()), "k string, n long")
    got = {r["k"]: r["count"] for r in rolling.repeat_rows(df, "n").groupBy("k").count().collect()}
    assert got == {k: n for k, n in counts.items() if n}


def test_quarantine_writes_both_tables(spark, odd):
    quarantined = demand.sales_quarantine(spark, odd)
    clean = session.current_table(spark, "sales_clean")
    both = clean.unionByName(quarantined.drop("reason"))
    sales = spark.read.parquet(f"{odd}/actual_sales.parquet").select(clean.columns)
    assert both.exceptAll(sales).count() == 0 and sales.exceptAll(both).count() == 0


def test_unclosed_cells_end_at_the_next_one():
    page = PageIndex("<table><tr><td><b>a<td>1<tr><td>c</table>")
    cells = [page.text(i) for i, e in enumerate(page.elements) if e.tag == "td"]
    assert cells == ["a", "1", "c"]
