"""Worked examples of the seasonality job."""

from __future__ import annotations

import pytest

from demandlab.operators import seasonality as ss


def _series(spark, rows):
    return spark.createDataFrame(rows, "regionid string, product string, yearweek int, qty double")


def test_small_windows_example(spark):
    qty = [(201550, 10.0), (201551, -5.0), (201552, 30.0), (201553, 999.0),
           (201601, 20.0), (201602, 100.0), (201603, 0.0), (201604, 40.0)]
    df = _series(spark, [("R", "P", w, q) for w, q in qty])
    out = ss.seasonality_index(df, trend=3, smooth=3).orderBy("yearweek").collect()
    assert [r.yearweek for r in out] == [201550, 201551, 201552, 201601, 201602, 201603, 201604]
    expected = [
        (5.0, 5.8926, 10.0, 8.6620, 1.1545, 1.1545),
        (13.3333, 6.0093, 7.3241, 15.7747, 0.0, 0.4643),
        (16.6667, 20.2759, 30.0, 23.4062, 1.2817, 1.2817),
        (50.0, 17.1053, 32.8947, 35.9955, 0.5556, 0.9139),
        (40.0, 5.0918, 45.0918, 36.9251, 2.7082, 1.2212),
        (46.6667, 13.8778, 32.7889, 38.9123, 0.0, 0.8426),
        (20.0, 18.8562, 38.8562, 35.8225, 1.1166, 1.0847),
    ]
    for r, e in zip(out, expected):
        got = (r.ma, r.stddev, r.refined, r.smoothed, r.seasonality_stable, r.seasonality_unstable)
        assert got == pytest.approx(e, abs=1e-4)
    assert out[1].qty == 0.0


def test_default_windows_flat(spark):
    qty = [10.0, -5.0, 30.0, 20.0, 100.0, 0.0, 40.0]
    df = _series(spark, [("R", "P", 201601 + i, q) for i, q in enumerate(qty)])
    for r in ss.seasonality_index(df).collect():
        assert r.ma == pytest.approx(200 / 7, abs=1e-4)
        assert r.seasonality_unstable == pytest.approx(1.0)


def test_zero_and_single_row_series_and_nulls(spark):
    rows = [("Z", "P", 201601 + i, 0.0) for i in range(4)] + [("O", "P", 201610, 7.0)]
    rows += [("N", "P", 201601, None), ("N", "P", 201602, 4.0), ("N", "P", 201602, 4.0)]
    out = {(r.regionid, r.yearweek): r for r in ss.seasonality_index(_series(spark, rows)).collect()}
    assert all(out[("Z", 201601 + i)].seasonality_stable == 1.0 for i in range(4))
    one = out[("O", 201610)]
    assert one.stddev is None and one.refined == 7.0 and one.seasonality_stable == 1.0
    assert out[("N", 201601)].seasonality_stable is None
    assert len(ss.seasonality_index(_series(spark, rows)).where("regionid = 'N'").collect()) == 3


def test_even_window_is_an_error(spark):
    df = _series(spark, [("R", "P", 201601, 1.0)])
    with pytest.raises(ValueError):
        ss.seasonality_index(df, trend=4)


def test_profile_compat_groups_by_quantity(spark):
    rows = [("R", "P", 201501, 5.0), ("R", "P", 201601, 7.0), ("R", "P", 201502, 5.0), ("R", "P", 201602, 5.0)]
    idx = ss.seasonality_index(_series(spark, rows))
    assert ss.seasonal_profile(idx).where("week = 1").count() == 1
    assert ss.seasonal_profile(idx, compat=True).where("week = 1").count() == 2
    assert ss.seasonal_profile(idx, compat=True).where("week = 2").count() == 1
