"""Backtests against the forecast job itself, run on sales that end at each origin."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandlab.operators.series import DEMAND_KEYS
from demandlab.plans import demand
from demandlab.sources import tables


def test_seasonal_backtest_equals_job_on_cut_sales(spark, odd):
    sales = demand._valid_sales(spark, odd)
    got = {r["origin"]: r for r in demand.seasonal_forecast_backtest(spark, odd).collect()}
    assert len(got) == 8
    actual = sales.groupBy(*DEMAND_KEYS, "yearweek").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("actual"))
    for origin in sorted(got)[::3]:
        root = tempfile.mkdtemp(prefix="cut-sales-")
        sales.where(F.col("yearweek") <= origin).write.parquet(os.path.join(root, "actual_sales.parquet"))
        tables.promotions(spark, odd).write.parquet(os.path.join(root, "promotions.parquet"))
        rows = demand.demand_forecast_rows(spark, root).where(F.col("yearweek") > demand_origin(spark, root, origin))
        both = rows.join(actual, [*DEMAND_KEYS, "yearweek"], "left").fillna(0.0, ["actual"])
        want = both.agg(
            F.count(F.lit(1)) / 4, F.avg(F.abs(F.col("fcst") - F.col("actual"))),
            F.avg(F.abs(F.col("fcst_timeseries") - F.col("actual"))), F.sum("actual"),
        ).first()
        assert tuple(got[origin])[1:] == pytest.approx(tuple(want), rel=1e-7), origin


def demand_origin(spark, root, expected):
    """The cut sales must end at the origin, or the job would forecast other weeks."""
    assert demand.sales_global_bounds(spark, root).first()["origin"] == expected
    return expected


def test_group_errors_add_up_to_backtest(spark, sf001, odd):
    for root in (sf001, odd):
        groups = demand.forecast_error_by_group(spark, root).agg(F.sum(F.col("pairs") * F.col("mae"))).first()[0]
        total = demand.naive_level_backtest(spark, root).agg(F.sum(4 * F.col("series") * F.col("mae"))).first()[0]
        assert groups == pytest.approx(total, rel=1e-9)
