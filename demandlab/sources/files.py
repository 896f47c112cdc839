"""File sources and sinks: CSV (any Java charset, e.g. MS949), XML records, nested JSON.

All are Spark's own data sources; these functions fix the options the jobs
rely on (no type inference, explicit encodings, flattened nested records).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.session import enable_legacy_charsets
from demandlab.sources.tables import conform

_SPARK_CHARSETS = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _charset(spark: SparkSession, encoding: str) -> str:
    if encoding.lower() not in _SPARK_CHARSETS:
        enable_legacy_charsets(spark)
    return encoding


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Comma CSV with a header; every column is a string unless ``schema`` is given."""
    reader = (
        spark.read.option("header", True)
        .option("encoding", _charset(spark, encoding))
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV; one part file only when asked for.

    Characters the charset cannot encode are written as ``?``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", _charset(df.sparkSession, encoding))
        .csv(path)
    )


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether every line of a CSV export is a whole record, so that tasks can share a file.

    A line break inside a field says no.  So do carriage returns, lines of white space and quotes within
    bare text, which mean something else to a reader that sees one line at a time.
    """
    line, quoted = F.col("value"), '"[^"]*"'
    unclosed = F.regexp_replace(line, quoted, "").contains('"')
    stray = F.regexp_replace(line, quoted, '"').rlike('[^",]"|"[^",]')
    unlike = unclosed | stray | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")
    return spark.read.text(path, lineSep="\n").where(unlike).count() == 0


def import_csv(spark: SparkSession, paths: list[str], schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Typed rows of CSV exports whose headers may differ in case and column order.

    Columns are found by name in each path; one that is missing stops the import with its name.
    Text is kept as written, line breaks in quotes included.  An empty field is empty text, or
    null in a column of another type.  Many tasks read a large UTF-8 file, unless its lines
    aren't whole records; then, and in other encodings, one task reads each file.
    """

    def typed(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType):
            return F.coalesce(F.col(field.name), F.lit("")).alias(field.name)
        return F.nullif(F.col(field.name), F.lit("")).cast(field.dataType).alias(field.name)

    reader = spark.read.options(
        header=True, inferSchema=False, escape='"', encoding=_charset(spark, encoding),
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )
    parts = []
    for path in paths:
        whole = encoding.lower() not in ("utf-8", "utf8") or not _lines_are_records(spark, path)
        parts.append(conform(reader.csv(path, multiLine=whole), schema.names).select(*map(typed, schema.fields)))
    return reduce(DataFrame.unionByName, parts)


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become ``parent<sep>child`` columns; arrays stay arrays."""

    def leaves(dtype: T.StructType, prefix: list[str]):
        for field in dtype.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                yield from leaves(field.dataType, path)
            else:
                yield path

    cols = []
    for path in leaves(df.schema, []):
        ref = F.col(path[0])
        for part in path[1:]:
            ref = ref.getField(part)
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def read_xml_records(spark: SparkSession, path: str, row_tag: str = "item") -> DataFrame:
    """One row per ``row_tag`` element; child elements matched by name, all text kept as written."""
    df = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("inferSchema", False)
        .option("ignoreSurroundingSpaces", False)
        .option("mode", "PERMISSIVE")
        .load(path)
    )
    return flatten(df)


def read_json_flat(spark: SparkSession, path: str, sep: str = ".") -> DataFrame:
    """Multi-line JSON documents; nested objects become dotted columns, lists stay lists."""
    return flatten(spark.read.option("multiLine", True).json(path), sep)
