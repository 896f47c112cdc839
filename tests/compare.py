"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "actual_sales", "promotions", "weekly_sales", "data_catalog", "payloads", "companies",
    "filing_responses", "reports", "board_pages", "image_files", "posts", "post_changes",
    "memo_saves",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v  # both sides are in UTC
    return list(rel.columns), [tuple(map(plain, row)) for row in rel.fetchall()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 6):.6f}")
    return (3, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same(df, root: str, sql: str) -> None:
    """The Spark DataFrame equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} rows"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    expected.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
