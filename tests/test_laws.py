"""Approximate queries within their error bounds, and other table-level laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from demandlab.functions.weeks import is_valid_yearweek
from demandlab.plans import demand, images, seasonality
from demandlab.sources import tables


def test_approx_distinct_items_error_bound(spark, odd):
    est = {(r.regionseg1, r.yearweek): r.items_est for r in demand.approx_distinct_items(spark, odd).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in tables.actual_sales(spark, odd).where("qty > 0").groupBy("regionseg1", "yearweek")
        .agg(F.count_distinct("productseg3")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_approx_quantiles_rank_bound(spark, odd):
    sales = tables.actual_sales(spark, odd).where(is_valid_yearweek("yearweek") & F.col("qty").isNotNull())
    groups = {}
    for r in sales.select("productseg2", "qty").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in demand.approx_qty_quantiles(spark, odd).collect():
        values = sorted(groups[r.productseg2])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_audit_matches_indices(spark, odd):
    audit = seasonality.seasonality_input_audit(spark, odd).agg(F.sum("kept_rows")).first()[0]
    assert audit == seasonality.seasonality_indices(spark, odd).count()


def test_bounds_law(spark, odd):
    bounds = demand.series_week_bounds(spark, odd)
    missing = demand.missing_series_weeks(spark, odd).groupBy(*demand.se.DEMAND_KEYS).count()
    joined = bounds.join(missing, list(demand.se.DEMAND_KEYS), "left").fillna(0, ["count"])
    from demandlab.functions.weeks import week_index

    bad = joined.where(
        F.col("n_weeks") + F.col("count") != week_index("last_week") - week_index("first_week") + 1
    )
    assert bad.count() == 0


def test_split_share_and_labels(spark, odd):
    split = images.train_test_split(spark, odd)
    total = split.count()
    test = split.where("split = 'test'").count()
    assert abs(test / total - 0.3) <= 0.05
    enc = images.label_encoding(spark, odd).orderBy("label_index").collect()
    assert [r["class"] for r in enc] == sorted(r["class"] for r in enc)
    assert sum(r.images for r in enc) == images.labeled_image_index(spark, odd).count()


def test_crop_boxes_law(spark, odd):
    for r in images.frame_crop_boxes(spark, odd).collect():
        assert r.x1 - r.x0 == 150 and r.y1 - r.y0 == 150
        assert r.x0 == math.floor(r.width / 2 - 75) and r.y0 == math.floor(r.height / 2 - 75)
