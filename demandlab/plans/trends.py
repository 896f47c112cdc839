"""How demand moves over the calendar: growth, silent promotions and the breadth of the assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlab.functions.weeks import week_index, yearweek_of_index
from demandlab.operators import intervals
from demandlab.operators.series import valid_weeks
from demandlab.session import write_table
from demandlab.sources import tables

REGION_ITEM = ["regionseg1", "productseg2", "productseg3"]
PRODUCT = ["regionseg1", "productseg2", "regionseg2", "productseg3"]
QUARTER, YEAR = 13, 52
#: Spans of the assortment report, in weeks.
SPANS = (4, 13, 52)
#: Sketches of 2^14 registers err by under 1 %.
SKETCH_BITS = 14


def _weeks_back(keys: list[str], weeks: int, ago: int = 0) -> Window:
    """Frame of ``weeks`` calendar weeks that end ``ago`` weeks before a row's own week."""
    return Window.partitionBy(*keys).orderBy("_i").rangeBetween(-ago - weeks + 1, -ago)


def item_demand_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each item's average weekly demand over a quarter against the same weeks a year earlier.

    The frames count weeks, not rows, so missing weeks add nothing but keep their place.
    """
    sales = valid_weeks(tables.actual_sales(spark, root))
    weekly = sales.groupBy(*REGION_ITEM, "yearweek").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    mean = lambda ago: F.sum("qty").over(_weeks_back(REGION_ITEM, QUARTER, ago)) / QUARTER
    found = weekly.withColumn("_i", week_index("yearweek")).select(
        *REGION_ITEM, "yearweek", "qty", mean(0).alias("avg_13w"), mean(YEAR).alias("last_year_avg_13w")
    )
    growth = F.when(F.col("last_year_avg_13w") > 0, F.col("avg_13w") / F.col("last_year_avg_13w") - 1)
    return found.withColumn("growth", growth)


def promotions_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Promotion periods that meet a period in which the account sold nothing of the item."""
    plans = valid_weeks(tables.promotions(spark, root), "targetweek").select(
        F.col("regionseg").alias("regionseg1"),
        F.col("productgroup").alias("productseg2"),
        F.col("salesid").alias("regionseg2"),
        F.col("item").alias("productseg3"),
        week_index("targetweek").alias("_i"),
    )
    sales = valid_weeks(tables.actual_sales(spark, root)).select(
        *PRODUCT, week_index("yearweek").alias("_i"), F.coalesce(F.col("qty") > 0, F.lit(False)).alias("sold")
    )
    promoted = intervals.runs(plans, PRODUCT, "_i", "promo_start", "promo_end")
    unsold = intervals.gaps(sales, PRODUCT, "_i", "sold", "gap_start", "gap_end")
    both = intervals.overlaps(promoted, unsold, PRODUCT, ("promo_start", "promo_end"), ("gap_start", "gap_end"))
    ends: list[Column] = [yearweek_of_index(x).alias(x) for x in ("promo_start", "promo_end", "gap_start", "gap_end")]
    return both.select(*PRODUCT, *ends, F.col("steps").cast("int").alias("overlap_weeks"))


def item_sketches(sales: DataFrame) -> DataFrame:
    """One mergeable summary of the items sold per region and week."""
    sold = valid_weeks(sales).where(F.col("qty") > 0)
    return sold.groupBy("regionseg1", "yearweek").agg(F.hll_sketch_agg("productseg3", F.lit(SKETCH_BITS)).alias("items"))


def breadth(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated number of different items over the last weeks, from stored summaries alone."""
    merged = lambda span: F.hll_sketch_estimate(F.hll_union_agg("items").over(_weeks_back(["regionseg1"], span)))
    return sketches.withColumn("_i", week_index("yearweek")).select(
        "regionseg1", "yearweek", *[merged(x).cast("long").alias(f"items_{x}w") for x in spans]
    )


def assortment_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Different items sold per region over the last 4, 13 and 52 weeks."""
    return breadth(write_table(item_sketches(tables.actual_sales(spark, root)), spark, "item_sketches"))


# Reference SQL (DuckDB dialect, tables as views under their names); used by the tests.
_WEEKS_CTE = """
sales AS (
  SELECT *, CAST(date_diff('day', DATE '1970-01-05', make_date(yearweek // 100, 1, 4)
       - CAST(isodow(make_date(yearweek // 100, 1, 4)) - 1 AS INTEGER)) // 7 + yearweek % 100 - 1 AS INTEGER) AS i
  FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
)
"""

ITEM_DEMAND_GROWTH_SQL = f"""
WITH {_WEEKS_CTE}, weekly AS (
  SELECT regionseg1, productseg2, productseg3, yearweek, i, coalesce(sum(qty), 0) AS qty FROM sales GROUP BY ALL
), means AS (
  SELECT a.regionseg1, a.productseg2, a.productseg3, a.yearweek, a.qty,
         sum(b.qty) FILTER (WHERE b.i > a.i - 13) / 13 AS avg_13w,
         sum(b.qty) FILTER (WHERE b.i <= a.i - 52 AND b.i > a.i - 65) / 13 AS last_year_avg_13w
  FROM weekly a JOIN weekly b
    ON a.regionseg1 = b.regionseg1 AND a.productseg2 = b.productseg2 AND a.productseg3 = b.productseg3 AND b.i <= a.i
  GROUP BY ALL
)
SELECT *, CASE WHEN last_year_avg_13w > 0 THEN avg_13w / last_year_avg_13w - 1 END AS growth FROM means
"""

ASSORTMENT_EXACT_SQL = f"""
WITH {_WEEKS_CTE}, sold AS (
  SELECT DISTINCT regionseg1, yearweek, i, productseg3 FROM sales WHERE qty > 0
)
SELECT a.regionseg1, a.yearweek,
       count(DISTINCT b.productseg3) FILTER (WHERE b.i > a.i - 4) AS items_4w,
       count(DISTINCT b.productseg3) FILTER (WHERE b.i > a.i - 13) AS items_13w,
       count(DISTINCT b.productseg3) FILTER (WHERE b.i > a.i - 52) AS items_52w
FROM (SELECT DISTINCT regionseg1, yearweek, i FROM sold) a
JOIN sold b ON a.regionseg1 = b.regionseg1 AND b.i <= a.i
GROUP BY ALL
"""
