"""Worked examples and laws of the demand job's operators."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandlab.functions.weeks import week_index
from demandlab.operators import forecast as fc
from demandlab.operators import promotions as pr
from demandlab.operators import series as se
from demandlab.plans import demand
from demandlab.plans.demand import gap_defaults
from demandlab.sources import tables

from .compare import assert_same

KEYS = ["regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3"]
JOINED = (
    "regionseg1 string, productseg2 string, regionseg2 string, regionseg3 string, productseg3 string, "
    "yearweek int, year int, week int, qty double, map_price double, ir double, pmap double, "
    "pmap10 double, pro_percent double, promotion_check string"
)


def joined(spark, rows, item="I"):
    data = [
        ("R", "G", "A000000001", "Shop ", item, yw, yw // 100, yw % 100, q, 0.0, 0.0, 0.0, 0.0, 0.0, "N")
        for yw, q in rows
    ]
    return spark.createDataFrame(data, JOINED)


def test_gap_fill_and_moving_average(spark):
    df = joined(spark, [(201552, 10.0), (201602, 20.0)])
    filled = se.fill_week_gaps(df, KEYS, gap_defaults())
    rows = filled.orderBy("yearweek").collect()
    assert [r.yearweek for r in rows] == [201552, 201553, 201601, 201602]
    assert [r.promotion_check for r in rows] == ["N", "N", "N", "N"]
    assert rows[1].week == 53 and rows[1].year == 2015
    ma = fc.demand_moving_average(filled).orderBy("yearweek").collect()
    assert [r.moving_avg for r in ma] == pytest.approx([10 / 3, 7.5, 7.5, 20 / 3])


def test_gap_fill_keeps_repeats_and_nulls_and_is_idempotent(spark):
    df = joined(spark, [(201550, None), (201550, None), (201601, 3.0), (201604, 4.0), (201604, 4.0)])
    once = se.fill_week_gaps(df, KEYS, gap_defaults())
    twice = se.fill_week_gaps(once, KEYS, gap_defaults())
    assert once.count() == 5 + 3 + 2
    assert twice.count() == once.count()
    assert once.agg(F.sum("qty")).first()[0] == 11.0
    assert once.where(F.col("qty").isNull()).count() == 2


def test_active_cutoff(spark):
    a = joined(spark, [(201610, 1.0), (201619, 1.0)], item="OLD")
    b = joined(spark, [(201610, 1.0), (201620, 0.0)], item="NEW")
    kept = se.keep_active(a.unionByName(b), F.lit(201620)).select("productseg3").distinct().collect()
    assert [r[0] for r in kept] == ["NEW"]


PROMO = (
    "regionseg string, salesid string, productgroup string, item string, targetweek int, planweek int, "
    "map_price double, ir double, pmap double, pmap10 double, pro_percent double"
)


def test_price_repair_examples(spark):
    rows = [
        ("R", "A", "G", "X", 201601, 201540, 1000.0, 105.0),
        ("R", "A", "G", "X", 201602, 201540, 0.0, 105.0),
        ("R", "A", "G", "X", 201603, 201540, 1100.0, 105.0),
        ("R", "A", "G", "Z", 201601, 201540, 0.0, 50.0),
        ("R", "A", "G", "Z", 201602, 201540, 0.0, 50.0),
        ("R", "A", "G", "T", 201602, 201540, 300.0, 20.0),
        ("R", "A", "G", "T", 201601, 201540, 200.0, 20.0),
        ("R", "A", "G", "S", 201601, 201540, 100.0, 100.0),
        ("R", "A", "G", "Q", 201530, 201540, 100.0, 1.0),
    ]
    df = spark.createDataFrame([r + (None, None, None) for r in rows], PROMO)
    out = {(r.item, r.targetweek): r for r in pr.repair_promotions(df).collect()}
    assert ("Q", 201530) not in out
    x = out[("X", 201601)]
    assert (x.map_price, x.ir, x.pmap, x.pmap10) == (1050.0, 105.0, 945.0, 851.0)
    assert x.pro_percent == pytest.approx(0.19)
    z = out[("Z", 201601)]
    assert (z.map_price, z.ir, z.pmap, z.pmap10, z.pro_percent) == (0.0, 0.0, 0.0, 0.0, 0.0)
    t = out[("T", 201602)]
    assert (t.map_price, t.pmap, t.pmap10) == (200.0, 180.0, 162.0)
    s = out[("S", 201601)]
    assert (s.map_price, s.pmap, s.pmap10, s.pro_percent) == (100.0, 0.0, 0.0, 0.0)


def test_attach_flags_and_duplicates(spark):
    sales = spark.createDataFrame(
        [("R", "D", "G", "A", "Shop", "X", 201601, 2016, 1, 5.0),
         ("R", "D", "G", "A", "Shop", "X", 201602, 2016, 2, 6.0),
         ("R", "D", "G", "A", "Shop", "X", 201453, 2014, 53, 6.0)],
        "regionseg1 string, productseg1 string, productseg2 string, regionseg2 string, regionseg3 string, "
        "productseg3 string, yearweek int, year int, week int, qty double",
    )
    plans = spark.createDataFrame(
        [("R", "A", "G", "X", 201601, 201540, 0.0, 0.0, 0.0, 0.0, 0.0),
         ("R", "A", "G", "X", 201601, 201541, 0.0, 0.0, 0.0, 0.0, 0.0)],
        PROMO,
    )
    out = pr.attach_promotions(sales, plans).collect()
    assert sorted((r.yearweek, r.promotion_check) for r in out) == [(201601, "Y"), (201601, "Y"), (201602, "N")]
    latest = pr.latest_plans(plans).collect()
    assert len(latest) == 1 and latest[0].planweek == 201541


def _history(spark, weeks, qty, item="I"):
    df = joined(spark, [(w, qty) for w in weeks], item=item)
    return fc.ratio_to_trend(fc.demand_moving_average(se.fill_week_gaps(df, KEYS, gap_defaults())))


def _all_weeks(first, last):
    out, w = [], first
    while w <= last:
        out.append(w)
        y, k = divmod(w, 100)
        limit = 53 if y == 2015 else 52
        w = (y + 1) * 100 + 1 if k == limit else w + 1
    return out


def _forecast(spark, active, origin, compat):
    oi = spark.range(1).select(week_index(F.lit(origin))).first()[0]
    return fc.forecast_rows(active, F.lit(oi), F.lit(oi + 4), 4, compat).orderBy("yearweek").collect()


def test_forecast_flat_series_both_modes(spark):
    active = _history(spark, _all_weeks(201528, 201627), 10.0)
    assert active.count() == 53
    default = _forecast(spark, active, 201627, False)
    assert [r.yearweek for r in default] == [201628, 201629, 201630, 201631]
    assert all((r.fcst, r.seasonality, r.fcst_timeseries) == pytest.approx((10, 1, 10)) for r in default)
    compat = _forecast(spark, active, 201627, True)
    assert all((r.fcst, r.seasonality, r.fcst_timeseries) == pytest.approx((10, 13.25, 530)) for r in compat)


def test_forecast_without_week_28(spark):
    active = _history(spark, _all_weeks(201601, 201627), 10.0)
    assert all(r.fcst_timeseries == pytest.approx(10) for r in _forecast(spark, active, 201627, False))
    assert all((r.seasonality, r.fcst_timeseries) == (0.0, 0.0) for r in _forecast(spark, active, 201627, True))


def test_lookback_across_new_year(spark):
    active = _history(spark, [201552, 201553, 201601, 201602], 10.0)
    assert _forecast(spark, active, 201602, False)[0].fcst == pytest.approx(10)
    assert _forecast(spark, active, 201602, True)[0].fcst == pytest.approx(5)


def test_series_ending_early_gets_past_weeks(spark):
    active = _history(spark, _all_weeks(201610, 201622), 3.0)
    rows = _forecast(spark, active, 201627, False)
    assert [r.yearweek for r in rows] == list(range(201623, 201632))
    assert all(r.fcst == 0 and r.fcst_timeseries == 0 for r in rows)


def test_only_factors_of_forecast_weeks_are_shuffled(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="factors-")
    base = ("R", "D", "G", "A000000001", "Shop")
    weeks = {"whole": _all_weeks(201501, 201627), "ended": _all_weeks(201501, 201620)}
    sales = [base + (item, w, w // 100, w % 100, float(w % 7)) for item in weeks for w in weeks[item]]
    spark.createDataFrame(
        sales,
        "regionseg1 string, productseg1 string, productseg2 string, regionseg2 string, regionseg3 string, "
        "productseg3 string, yearweek int, year int, week int, qty double",
    ).write.parquet(os.path.join(root, "actual_sales.parquet"))
    spark.createDataFrame([], PROMO).write.parquet(os.path.join(root, "promotions.parquet"))
    seen, factors = [], fc.week_factors
    monkeypatch.setattr(fc, "week_factors", lambda rows, keys: seen.append(factors(rows, keys)) or seen[-1])
    assert_same(demand.demand_plan(spark, root), root, demand.DEMAND_PLAN_SQL)
    assert_same(demand.demand_forecast_rows(spark, root), root, demand.DEMAND_FORECAST_ROWS_SQL)
    assert {r.week for r in seen[0].collect()} == set(range(21, 32))


def test_compat_moving_average_mixes_items(spark):
    a = joined(spark, [(201601, 10.0), (201602, 10.0), (201603, 10.0)], item="A")
    b = joined(spark, [(201601, 100.0), (201602, 100.0), (201603, 100.0)], item="B")
    got = fc.demand_moving_average(a.unionByName(b), compat=True)
    vals = [r.moving_avg for r in got.orderBy("productseg3", "yearweek").collect()]
    assert vals == pytest.approx([10, 32.5, 46, 64, 77.5, 100])
    default = fc.demand_moving_average(a.unionByName(b)).orderBy("productseg3", "yearweek").collect()
    assert [r.moving_avg for r in default] == pytest.approx([10, 10, 10, 100, 100, 100])


def test_quarantine_law(spark, sf001):
    from demandlab.plans.demand import split_quarantine

    sales = tables.actual_sales(spark, sf001)
    clean, bad = split_quarantine(sales)
    assert clean.count() + bad.count() == sales.count()
    assert clean.unionByName(bad.drop("reason")).exceptAll(sales).count() == 0
    assert sales.exceptAll(clean.unionByName(bad.drop("reason"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from demandlab.operators import seasonality as ss

    sales = tables.actual_sales(spark, odd)
    plans = pr.repair_promotions(tables.promotions(spark, odd))
    one = se.fill_week_gaps(pr.attach_promotions(sales.coalesce(1), plans), KEYS, gap_defaults())
    many = se.fill_week_gaps(pr.attach_promotions(sales.repartition(13), plans), KEYS, gap_defaults())
    a = fc.ratio_to_trend(fc.demand_moving_average(one))
    b = fc.ratio_to_trend(fc.demand_moving_average(many))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    weekly = spark.read.parquet(f"{odd}/weekly_sales.parquet")
    x = ss.seasonality_index(weekly.coalesce(1))
    y = ss.seasonality_index(weekly.repartition(11))
    assert x.exceptAll(y).count() == 0


def test_preview_is_the_start_of_the_sorted_table(spark, odd):
    order = ["regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3", "yearweek", "qty"]
    rows = tables.actual_sales(spark, odd).select(order).collect()
    first = sorted(rows, key=lambda r: [(x is not None, x if x is not None else 0) for x in r])[:10]
    assert demand.sales_preview(spark, odd).select(order).collect() == first


def test_forecast_has_nineteen_columns(spark, odd):
    assert demand.demand_forecast(spark, odd).columns == [
        "regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3", "yearweek", "year", "week", "qty",
        "map_price", "ir", "pmap", "pmap10", "pro_percent", "promotion_check",
        "moving_avg", "seasonality", "fcst", "fcst_timeseries",
    ]
