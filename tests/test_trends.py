"""Growth, silent promotions, stored item summaries and the joins they stand on."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from demandlab.operators import asof, intervals
from demandlab.plans import demand, pricing, trends
from demandlab.session import current_table
from demandlab.streaming import silences

from .compare import duckdb_rows


def monday(yearweek: int) -> datetime.date | None:
    try:
        return datetime.date.fromisocalendar(yearweek // 100, yearweek % 100, 1)
    except ValueError:
        return None


def stretches(weeks: set) -> list[tuple]:
    """Runs of consecutive Mondays."""
    out: list[list] = []
    for day in sorted(weeks):
        if out and day - out[-1][1] == datetime.timedelta(7):
            out[-1][1] = day
        else:
            out.append([day, day])
    return [tuple(x) for x in out]


def span(first, last) -> set:
    return {first + datetime.timedelta(7 * i) for i in range((last - first).days // 7 + 1)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_promotions_without_sales_match_a_plain_pass(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, plans = duckdb_rows(root, "SELECT DISTINCT regionseg, productgroup, salesid, item, targetweek FROM promotions")
    _, sales = duckdb_rows(root, "SELECT regionseg1, productseg2, regionseg2, productseg3, yearweek, bool_or(coalesce(qty > 0, false)) FROM actual_sales GROUP BY ALL")
    promoted, seen, sold = {}, {}, {}
    for *key, week in plans:
        if monday(week):
            promoted.setdefault(tuple(key), set()).add(monday(week))
    for *key, week, any_sold in sales:
        if monday(week):
            seen.setdefault(tuple(key), set()).add(monday(week))
            sold.setdefault(tuple(key), set()).update({monday(week)} if any_sold else ())
    label = lambda day: day.isocalendar()[0] * 100 + day.isocalendar()[1]
    wanted = set()
    for key in promoted.keys() & seen.keys():
        quiet = stretches(span(min(seen[key]), max(seen[key])) - sold[key])
        for a, b in stretches(promoted[key]):
            for c, d in quiet:
                shared = len(span(a, b) & span(c, d))
                if shared:
                    wanted.add((*key, *map(label, (a, b, c, d)), shared))
    got = [tuple(r) for r in trends.promotions_without_sales(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_overlaps_come_once_whatever_the_width(spark):
    rng = random.Random(2)
    make = lambda n: [(rng.randint(0, 2), s, s + rng.randint(0, 60)) for s in (rng.randint(-50, 200) for _ in range(n))]
    left, right = sorted(set(make(40))), sorted(set(make(40)))
    a, b = spark.createDataFrame(left, "k int, a int, b int"), spark.createDataFrame(right, "k int, c int, d int")
    wanted = sorted((k, w, x, y, z, min(x, z) - max(w, y) + 1) for k, w, x in left for j, y, z in right if j == k and max(w, y) <= min(x, z))
    for width in (1, 7, 1000):
        got = intervals.overlaps(a, b, ["k"], ("a", "b"), ("c", "d"), width).select("k", "a", "b", "c", "d", "steps")
        assert sorted(tuple(r) for r in got.collect()) == wanted


def test_as_of_join_with_ties_and_copies(spark):
    facts = spark.createDataFrame([("x", 5, 1.0), ("x", 5, 1.0), ("x", 4, 2.0), ("x", 9, None), ("y", 9, 3.0), (None, 9, 4.0)], "k string, t int, q double")
    known = spark.createDataFrame([("x", 5, "b"), ("x", 1, "a"), ("x", 10, "late"), ("y", 10, "late"), (None, 1, "n")], "k string, s int, v string")
    got = asof.join_latest_known(facts, known, ["k"], "t", "s", ["v"]).select("k", "t", "s", "v").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("x", 5, 5, "b"), ("x", 5, 5, "b"), ("x", 4, 1, "a"), ("x", 9, 5, "b"), ("y", 9, None, None), (None, 9, None, None)], key=str
    )


def test_later_plans_never_change_earlier_values(spark, sf001):
    sales = demand.tables.actual_sales(spark, sf001).select(*pricing.SALE)
    prices = pricing.planned_prices(demand.tables.promotions(spark, sf001))
    value = lambda known: asof.join_latest_known(sales, known, pricing.ITEM, "yearweek", "price_week", ["price"]).where("yearweek < 201520")
    assert value(prices).exceptAll(value(prices.where("price_week < 201520"))).count() == 0


def test_levels_of_the_report_add_up(spark, sf001):
    report = pricing.sales_value_report(spark, sf001).toPandas()
    sums = report.groupby(["year", "level"])[["n_rows", "qty", "value", "unpriced_rows"]].sum().unstack("level")
    for column in ("n_rows", "qty", "value", "unpriced_rows"):
        for level in pricing.LEVELS:
            assert sums[column][level].to_list() == pytest.approx(sums[column]["all"].to_list())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_breadth_is_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, rows = duckdb_rows(root, trends.ASSORTMENT_EXACT_SQL)
    exact = {r[:2]: r[2:] for r in rows}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in trends.assortment_breadth(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for k in exact for a, b in zip(got[k], exact[k]))
    stored = current_table(spark, "item_sketches")  # later questions need the summaries only
    again = {tuple(r)[:2]: r.items_13w for r in trends.breadth(stored, (13,)).collect()}
    assert again == {k: v[1] for k, v in got.items()}


def test_silence_alerts_survive_a_stop_and_late_rows(spark, tmp_path, sf001):
    sales = demand.tables.actual_sales(spark, sf001).where("productseg2 <= 'PG05' OR hash(productseg3) % 3 = 0")
    source, home = str(tmp_path / "in"), str(tmp_path / "home")
    wanted = sorted(map(tuple, silences.silences(silences.seen_weeks(sales)).collect()), key=str)
    reports = []
    for part in range(3):  # the newest weeks arrive first, so the later parts are late rows
        rows = sales.where(F.pmod(F.col("yearweek"), F.lit(3)) == 2 - part)
        rows.coalesce(1).write.mode("append").parquet(source)
        reports.append(sorted(map(tuple, silences.run_silence_alerts(spark, source, home).collect()), key=str))
    assert reports[-1] == wanted and reports[0] != wanted
    assert sorted(map(tuple, silences.run_silence_alerts(spark, source, home).collect()), key=str) == wanted


def test_open_silences_are_the_discontinued_series(spark, sf001):
    open_ = silences.silences(silences.seen_weeks(demand.tables.actual_sales(spark, sf001))).where("resumed_week IS NULL")
    keys = [*silences.DEMAND_KEYS, "last_week"]
    dropped = demand.discontinued_series(spark, sf001).select(*keys)
    assert open_.select(*keys).exceptAll(dropped).count() == 0 and dropped.exceptAll(open_.select(*keys)).count() == 0
