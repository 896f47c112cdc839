"""Sales valued at the list prices that planning knew, and reports on that value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.weeks import year_of
from demandlab.operators.asof import join_latest_known
from demandlab.operators.numbering import running_totals
from demandlab.operators.series import valid_weeks
from demandlab.session import materialize
from demandlab.sources import tables

ITEM = ("productseg2", "productseg3")
SALE = ["regionseg1", "productseg2", "regionseg2", "regionseg3", "productseg3", "yearweek", "qty"]
#: Levels of the value report, each with the columns it adds to the one before.
LEVELS = {
    "all": [],
    "region": ["regionseg1"],
    "account": ["regionseg2"],
    "shop": ["regionseg3"],
    "item": ["productseg2", "productseg3"],
}


def planned_prices(promotions: DataFrame) -> DataFrame:
    """Mean list price of each item in each plan week; a price of 0 means unknown."""
    known = promotions.where(F.col("map_price") > 0)
    named = known.select(F.col("productgroup").alias("productseg2"), F.col("item").alias("productseg3"), "planweek", "map_price")
    return named.groupBy(*ITEM, F.col("planweek").alias("price_week")).agg(F.avg("map_price").alias("price"))


def sales_value(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the latest price planned up to its week; later plans never change it."""
    sales = valid_weeks(tables.actual_sales(spark, root)).select(*SALE)
    priced = join_latest_known(sales, planned_prices(tables.promotions(spark, root)), ITEM, "yearweek", "price_week", ["price"])
    return priced.withColumn("value", F.col("qty") * F.col("price"))


def value_by_level(sales: DataFrame) -> DataFrame:
    """Rows, quantity and value per year at every level of ``LEVELS``.

    The sales are summed once for the lowest level; all levels are sums of those.  A column that
    a level lacks is null; ``level`` tells such a total from a detail whose own name is null.
    """
    columns = [c for added in LEVELS.values() for c in added]
    year = year_of("yearweek").alias("year")
    lowest = sales.groupBy(year, *columns).agg(
        F.count("*").alias("n_rows"),
        F.sum("qty").alias("qty"),
        F.sum("value").alias("value"),
        F.count_if(F.col("price").isNull()).alias("unpriced_rows"),
    )
    sets, names, held = [], F.lit(None).cast("string"), ["year"]
    for level, added in LEVELS.items():
        held = held + added
        sets.append([F.col(c) for c in held])
        missing = len(columns) + 1 - len(held)
        names = F.when(F.grouping_id() == (1 << missing) - 1, level).otherwise(names)
    totals = [F.sum(c).alias(c) for c in ("n_rows", "qty", "value", "unpriced_rows")]
    report = lowest.groupingSets(sets, "year", *columns).agg(names.alias("level"), *totals)
    return report.select("year", "level", "regionseg1", "regionseg2", "regionseg3", *ITEM, "n_rows", "qty", "value", "unpriced_rows")


def sales_value_report(spark: SparkSession, root: str) -> DataFrame:
    return value_by_level(sales_value(spark, root))


def item_value_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Items by falling value, with their share and that of all items up to them."""
    valued = sales_value(spark, root).where(F.col("value").isNotNull())
    items = materialize(valued.groupBy(*ITEM).agg(F.sum("value").alias("value")), "item-values")
    ranked = running_totals(items.withColumn("_order", F.struct(-F.col("value"), *ITEM)), "_order", "value", "_rank", "_sum")
    total = items.select(F.sum("value")).scalar()
    share = lambda x: F.when(total != 0, F.col(x) / total)
    return ranked.select(
        *ITEM, F.col("_rank").alias("position"), "value", share("value").alias("share"), share("_sum").alias("cumulative_share")
    )


# Reference SQL (DuckDB dialect, tables as views under their names); used by the tests.
_VALUE_CTE = """
prices AS (
  SELECT productgroup, item, planweek, avg(map_price) AS price
  FROM promotions WHERE map_price > 0 GROUP BY ALL
), sales AS (
  SELECT * FROM actual_sales
  WHERE yearweek % 100 BETWEEN 1 AND week(make_date(yearweek // 100, 12, 28))
), valued AS (
  SELECT regionseg1, productseg2, regionseg2, regionseg3, productseg3, yearweek, qty,
         planweek AS price_week, price, qty * price AS value
  FROM sales ASOF LEFT JOIN prices
    ON productseg2 = productgroup AND productseg3 = item AND yearweek >= planweek
)
"""

SALES_VALUE_SQL = f"WITH {_VALUE_CTE} SELECT * FROM valued"

SALES_VALUE_REPORT_SQL = f"""
WITH {_VALUE_CTE}
SELECT yearweek // 100 AS year,
       CASE grouping(regionseg1, regionseg2, regionseg3, productseg2, productseg3)
            WHEN 31 THEN 'all' WHEN 15 THEN 'region' WHEN 7 THEN 'account' WHEN 3 THEN 'shop' ELSE 'item' END AS level,
       regionseg1, regionseg2, regionseg3, productseg2, productseg3,
       count(*) AS n_rows, sum(qty) AS qty, sum(value) AS value,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_rows
FROM valued
GROUP BY GROUPING SETS (
  (yearweek // 100), (yearweek // 100, regionseg1), (yearweek // 100, regionseg1, regionseg2),
  (yearweek // 100, regionseg1, regionseg2, regionseg3),
  (yearweek // 100, regionseg1, regionseg2, regionseg3, productseg2, productseg3))
"""

ITEM_VALUE_RANKING_SQL = f"""
WITH {_VALUE_CTE}, items AS (
  SELECT productseg2, productseg3, sum(value) AS value FROM valued WHERE value IS NOT NULL GROUP BY ALL
)
SELECT productseg2, productseg3,
       row_number() OVER w AS position, value,
       value / nullif(sum(value) OVER (), 0) AS share,
       sum(value) OVER (w ROWS UNBOUNDED PRECEDING) / nullif(sum(value) OVER (), 0) AS cumulative_share
FROM items WINDOW w AS (ORDER BY value DESC, productseg2, productseg3)
"""
