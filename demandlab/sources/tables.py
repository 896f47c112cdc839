"""Typed readers for the tables a job starts from.

Each reader takes the folder that holds ``<name>.parquet`` tables and applies an
explicit schema, so that a changed or partly broken file fails loudly at the
boundary instead of deep inside a job.  Only the columns a job selects are read:
Parquet column pruning and predicate pushdown apply to everything returned here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTUAL_SALES = T.StructType(
    [
        T.StructField("regionseg1", T.StringType()),
        T.StructField("productseg1", T.StringType()),
        T.StructField("productseg2", T.StringType()),
        T.StructField("regionseg2", T.StringType()),
        T.StructField("regionseg3", T.StringType()),
        T.StructField("productseg3", T.StringType()),
        T.StructField("yearweek", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("qty", T.DoubleType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("regionseg", T.StringType()),
        T.StructField("salesid", T.StringType()),
        T.StructField("productgroup", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("targetweek", T.IntegerType()),
        T.StructField("planweek", T.IntegerType()),
        T.StructField("map_price", T.DoubleType()),
        T.StructField("ir", T.DoubleType()),
        T.StructField("pmap", T.DoubleType()),
        T.StructField("pmap10", T.DoubleType()),
        T.StructField("pro_percent", T.DoubleType()),
    ]
)

WEEKLY_SALES = T.StructType(
    [
        T.StructField("regionid", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("yearweek", T.IntegerType()),
        T.StructField("qty", T.DoubleType()),
    ]
)

SCHEMAS = {
    "actual_sales": ACTUAL_SALES,
    "promotions": PROMOTIONS,
    "weekly_sales": WEEKLY_SALES,
}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_location(root: str, name: str) -> str:
    """Glob that matches exactly the table's file or folder, as a stream source path.

    File stream sources list a directory or a glob; a glob keeps a one-file
    table usable as a stream and picks up files added next to it.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; known tables get their explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(root, name))


def actual_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actual_sales")


def promotions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "promotions")


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weekly_sales")


def conform(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select columns by case-insensitive name and give them the wanted names.

    ``columns`` maps a source name (any case) to an output name, or lists
    output names that are looked up ignoring case.  A missing column is an error.
    """
    wanted = columns if isinstance(columns, dict) else {c: c for c in columns}
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in wanted if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[df[by_lower[src.lower()]].alias(dst) for src, dst in wanted.items()])
