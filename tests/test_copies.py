"""Long runs of identical rows: compressed windows equal plain windows exactly."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from demandlab.operators import forecast as fc
from demandlab.operators import series as se
from demandlab.operators.rolling import CHUNK, repeat_rows, split_by_copies
from demandlab.plans import demand, seasonality

from .compare import assert_same


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_seasonality_with_copy_runs(spark):
    root = tempfile.mkdtemp(prefix="copies-")
    rows = [("R", "P", w, float(w % 7)) for w in range(201601, 201650)]
    rows += [("R", "P", 201620, 3.0)] * 60 + [("R", "P", 201630, None)] * 40 + [("S", "P", 201605, 1.0)] * 30
    _write(spark, root, "weekly_sales", rows, "regionid string, product string, yearweek int, qty double")
    out = seasonality.seasonality_indices(spark, root)
    assert out.count() == len(rows)
    assert_same(out, root, seasonality.SEASONALITY_INDICES_SQL)


def test_demand_chain_with_copy_runs(spark):
    root = tempfile.mkdtemp(prefix="copies-")
    base = ("R", "D", "G", "A000000001", "Shop", "X")
    sales = [base + (w, w // 100, w % 100, float(w % 5)) for w in (201540, 201541, 201545, 201550, 201552, 201603)]
    sales += [base + (201548, 2015, 48, 7.0)] * 23 + [base + (201601, 2016, 1, None)] * 9
    sales += [("R", "D", "G", "A000000002", "Shop", "Y", 201553, 2015, 53, 2.0)] * 12
    _write(spark, root, "actual_sales", sales,
           "regionseg1 string, productseg1 string, productseg2 string, regionseg2 string, regionseg3 string, "
           "productseg3 string, yearweek int, year int, week int, qty double")
    plans = [("R", "A000000001", "G", "X", 201548, 201540, 100.0, 10.0, None, None, None)] * 2
    _write(spark, root, "promotions", plans,
           "regionseg string, salesid string, productgroup string, item string, targetweek int, planweek int, "
           "map_price double, ir double, pmap double, pmap10 double, pro_percent double")
    out = demand.demand_seasonality_ratio(spark, root)
    assert_same(out, root, demand.DEMAND_SEASONALITY_RATIO_SQL)
    assert_same(demand.gap_filled_sales(spark, root), root, demand.GAP_FILLED_SALES_SQL)
    assert_same(demand.demand_forecast_rows(spark, root), root, demand.DEMAND_FORECAST_ROWS_SQL)
    assert_same(demand.trailing_demand_level(spark, root), root, demand.TRAILING_DEMAND_LEVEL_SQL)
    before_forecasts = lambda df: sorted(map(str, df.where("yearweek <= 201553").select("productseg3", "yearweek", "seasonality").collect()))
    assert before_forecasts(demand.demand_forecast(spark, root)) == before_forecasts(demand.active_series(spark, root))


def test_sales_that_differ_in_unused_columns_only_are_copies(spark):
    root = tempfile.mkdtemp(prefix="copies-")
    sales = [("R", f"D{n}", "G", "A000000001", "Shop", "X", 201548, n, n, 7.0) for n in range(50)]
    _write(spark, root, "actual_sales", sales,
           "regionseg1 string, productseg1 string, productseg2 string, regionseg2 string, regionseg3 string, "
           "productseg3 string, yearweek int, year int, week int, qty double")
    _write(spark, root, "promotions", [],
           "regionseg string, salesid string, productgroup string, item string, targetweek int, planweek int, "
           "map_price double, ir double, pmap double, pmap10 double, pro_percent double")
    assert demand._joined_compressed(spark, root).count() == 2 * demand.MA_HALO + 1
    filled = demand.gap_filled_sales(spark, root)
    assert filled.where("year = 2015 AND week = 48 AND qty = 7").count() == filled.count() == 50


def test_copies_are_dealt_over_tasks(spark):
    rows = spark.createDataFrame([("long", 40 * CHUNK + 1), ("once", 1), ("none", 0)], "name string, times long")
    out = repeat_rows(rows, "times")
    per_task = out.where("name = 'long'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 40 * CHUNK + 1 and len(per_task) > 4
    assert out.where("name <> 'long'").collect() == [("once",)]


def test_rows_are_split_by_their_copies(spark):
    rows = spark.createDataFrame([("a", 1)] * 3 + [("b", None)] * 2 + [("c", 5), (None, None)], "name string, n int")
    few, many = split_by_copies(rows, 2)
    assert sorted(map(str, few.collect())) == sorted(map(str, rows.where("name IS NULL OR name <> 'a'").collect()))
    assert [tuple(r) for r in many.collect()] == [("a", 1)] * 3


def test_last_week_is_read_while_gaps_are_filled(spark):
    sales = spark.createDataFrame(
        [("R", "G", "A", "S", item, week, 1.0) for item, week in [("X", 201601), ("X", 201604), ("Y", 201602)]],
        "regionseg1 string, productseg2 string, regionseg2 string, regionseg3 string, productseg3 string, yearweek int, qty double",
    )
    filled = se.fill_week_gaps(sales, with_last=True)
    assert {(r.productseg3, r[se.LAST_WEEK]) for r in filled.collect()} == {("X", 201604), ("Y", 201602)}
    averaged = fc.ratio_to_trend(filled.withColumn("moving_avg", F.avg("qty").over(Window.partitionBy("regionseg1"))))
    kept = se.keep_active(averaged, F.lit(201603))
    assert kept.count() == 4 and se.LAST_WEEK not in kept.columns
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_sales_are_shuffled_once_for_plans_and_windows(spark):
    root = tempfile.mkdtemp(prefix="copies-")
    base = ("R", "D", "G", "A000000001", "Shop")
    sales = [base + (item, w, w // 100, w % 100, float(w % 5)) for item in "XYZ" for w in range(201601, 201620, 2)]
    _write(spark, root, "actual_sales", sales,
           "regionseg1 string, productseg1 string, productseg2 string, regionseg2 string, regionseg3 string, "
           "productseg3 string, yearweek int, year int, week int, qty double")
    plans = [("R", "A000000001", "G", "X", w, p, 100.0, 10.0, None, None, None) for w in (201603, 201604) for p in (201540, 201541)]
    _write(spark, root, "promotions", plans,
           "regionseg string, salesid string, productgroup string, item string, targetweek int, planweek int, "
           "map_price double, ir double, pmap double, pmap10 double, pro_percent double")
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:  # as for plans that are too many to be copied to all tasks
        spark.conf.set(name, "-1")
    try:
        rows = demand._ratio_compressed(spark, root, with_last=True)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert_same(demand.demand_seasonality_ratio(spark, root), root, demand.DEMAND_SEASONALITY_RATIO_SQL)
    finally:
        for name in limits:
            spark.conf.unset(name)
    after_copies = plan.split("Union")[0]
    assert "SortMergeJoin" in after_copies and after_copies.count("Exchange hashpartitioning(regionseg1") == 1
