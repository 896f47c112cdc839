"""File sources and sinks by round trip, and small column helpers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.functions.text import call_argument, pad_code, parse_amount, query_param
from demandlab.operators.pages import attachment_links
from demandlab.operators.quality import row_counts
from demandlab.sources import files
from demandlab.sources.tables import conform


def _tmp():
    return tempfile.mkdtemp(prefix="src-")


def test_ms949_csv_round_trip(spark):
    df = spark.createDataFrame([("똠방", "a,b", "x")], "name string, note string, other string")
    path = os.path.join(_tmp(), "out")
    files.write_csv(df, path, encoding="MS949", single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = files.read_csv(spark, path, encoding="MS949").collect()
    assert [tuple(r) for r in back] == [("똠방", "a,b", "x")]


def test_xml_records_by_name(spark):
    path = os.path.join(_tmp(), "items.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<r><item><a>005930</a><b>x</b></item><item><b>y</b><a>7</a></item></r>")
    rows = sorted(tuple(r) for r in files.read_xml_records(spark, path).select("a", "b").collect())
    assert rows == [("005930", "x"), ("7", "y")]


def test_json_flattening(spark):
    path = os.path.join(_tmp(), "doc.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "station": {"geo": {"lat": 1.5}, "name": "s"}, "readings": [1.0, 2.0]}')
    df = files.read_json_flat(spark, path)
    assert set(df.columns) == {"id", "station.geo.lat", "station.name", "readings"}
    assert df.select("`station.geo.lat`").first()[0] == 1.5


def test_conform_ignores_case(spark):
    df = spark.createDataFrame([(1, "a")], "RegionSeg1 int, PLANWEE string")
    out = conform(df, {"regionseg1": "regionseg1", "planwee": "planweek"})
    assert out.columns == ["regionseg1", "planweek"]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("5930", " 1,234 567", "https://x/viewer.do?rcpNo=2019&dcmNo=77", "openPdfDownload('123', '456')"),
         ("1234567", "(12)", "https://x/viewer.do?dcmNo=1", "none")],
        "code string, amount string, url string, js string",
    )
    got = df.select(
        pad_code(F.col("code")), parse_amount(F.col("amount")), query_param(F.col("url"), "rcpNo"),
        call_argument(F.col("js"), "openPdfDownload", 1),
    ).collect()
    assert [tuple(r) for r in got] == [("005930", 1234567, "2019", "456"), ("1234567", None, None, None)]


def test_links_and_counts(spark):
    # A made-up page for the test.
    page = '<div><a class="file" href="/a">1</a><a class="file" href="/b">2</a><a class="file" href="/c">3</a></div>'
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    assert attachment_links(pages, "page_id", "a.file", 2).first().link == "/c"
    counts = row_counts(spark.range(10), F.col("id") > 6).first()
    assert (counts.rows, counts.kept) == (10, 3)


def test_import_finds_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,Size,place\r\n" a ""b"", c\nd",007,\r\n"",,x\r\n', newline="")
    (tmp_path / "b.csv").write_text("PLACE,NAME,SIZE,OTHER\n 서울 ,A,2,z\n")
    schema = T.StructType().add("name", "string").add("size", T.IntegerType()).add("place", "string")
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    got = sorted(tuple(r) for r in files.import_csv(spark, paths, schema).collect())
    assert got == [("", None, "x"), (' a "b", c\nd', 7, ""), ("A", 2, " 서울 ")]
    with pytest.raises(ValueError, match="weight"):
        files.import_csv(spark, paths, schema.add("weight", "double"))


def test_import_shares_a_file_between_tasks(spark, tmp_path):
    schema = T.StructType().add("name", "string").add("size", T.IntegerType())
    # Made-up rows: quotes, commas and spaces inside fields, but each line is a record.
    rows = [(' a "b", c' if n % 3 else "", n) for n in range(5000)]
    lines = ['"{}",{}'.format(name.replace('"', '""'), n) for name, n in rows]
    (tmp_path / "lines.csv").write_text("\n".join(["NAME,size", *lines, ""]))
    (tmp_path / "broken.csv").write_text("\n".join(["NAME,size", *lines, '"x', 'y",1', ""]))
    (tmp_path / "stray.csv").write_text('name,size\na"b,1\n"c"",\nd",2\n')
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        shared, broken, stray = (
            files.import_csv(spark, [str(tmp_path / f"{name}.csv")], schema) for name in ("lines", "broken", "stray")
        )
        assert shared.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in shared.collect()) == sorted(rows)
        assert sorted(tuple(r) for r in broken.collect()) == sorted([*rows, ("x\ny", 1)])
        assert sorted(tuple(r) for r in stray.collect()) == [('a"b', 1), ('c",\nd', 2)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
