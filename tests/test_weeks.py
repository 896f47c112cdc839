"""ISO-week arithmetic agrees with Python's ISO calendar."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlab.functions import weeks as W


def _iso_yw(d: dt.date) -> int:
    y, w, _ = d.isocalendar()
    return y * 100 + w


def test_worked_examples(spark):
    cases = [(201552, 1, 201553), (201553, 1, 201601), (201652, 1, 201701), (201627, 4, 201631),
             (201501, 105, 201701), (201601, -1, 201553), (201653, 1, None), (201400, 1, None),
             (201453, 1, None)]
    df = spark.createDataFrame([(a, n) for a, n, _ in cases], "yw int, n int")
    got = [r[0] for r in df.select(W.add_weeks("yw", F.col("n"))).collect()]
    assert got == [c[2] for c in cases]


def test_weeks_in_year(spark):
    df = spark.createDataFrame([(y,) for y in range(2000, 2031)], "y int")
    got = {r[0]: r[1] for r in df.select("y", W.weeks_in_year("y")).collect()}
    for y, n in got.items():
        assert n == dt.date(y, 12, 28).isocalendar()[1]


@settings(max_examples=25, deadline=None)
@given(
    days=st.lists(st.integers(min_value=0, max_value=18000), min_size=1, max_size=40),
    shift=st.integers(min_value=-120, max_value=120),
)
def test_add_weeks_matches_python(spark, days, shift):
    base = dt.date(1990, 1, 1)
    dates = [base + dt.timedelta(days=d) for d in days]
    rows = [(_iso_yw(d),) for d in dates]
    df = spark.createDataFrame(rows, "yw int")
    got = [
        tuple(r)
        for r in df.select(
            "yw", W.add_weeks("yw", shift).alias("s"), W.add_weeks(W.add_weeks("yw", shift), -shift)
        ).collect()
    ]
    for (yw, s, back), d in zip(got, dates):
        assert s == _iso_yw(d + dt.timedelta(weeks=shift))
        assert back == yw


def test_week_index_round_trip(spark):
    df = spark.createDataFrame([(201452,), (201501,), (201553,), (201601,)], "yw int")
    got = df.select(W.yearweek_of_index(W.week_index("yw"))).collect()
    assert [r[0] for r in got] == [201452, 201501, 201553, 201601]
    idx = [r[0] for r in df.select(W.week_index("yw")).collect()]
    assert idx[1] - idx[0] == 1 and idx[3] - idx[2] == 1
