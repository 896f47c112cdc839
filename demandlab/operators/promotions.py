"""Promotion plans: trimming, list-price repair, derived prices and the sales join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.weeks import is_valid_yearweek, week_of, year_of

PRICE_COLUMNS = ["map_price", "ir", "pmap", "pmap10", "pro_percent"]
PLAN_COLUMNS = [
    "regionseg",
    "salesid",
    "productgroup",
    "item",
    "targetweek",
    "planweek",
    *PRICE_COLUMNS,
]
PLAN_KEYS = ["regionseg", "salesid", "productgroup", "item", "targetweek"]
# Sales column -> promotion column of the equi-join.
SALES_TO_PLAN = {
    "regionseg1": "regionseg",
    "productseg2": "productgroup",
    "regionseg2": "salesid",
    "productseg3": "item",
    "yearweek": "targetweek",
}
# Sales columns that name an account's item.  All rows of a series share them.
ITEM_KEYS = [k for k in SALES_TO_PLAN if k != "yearweek"]
SALES_COLUMNS = [
    "regionseg1",
    "productseg2",
    "regionseg2",
    "regionseg3",
    "productseg3",
    "yearweek",
    "year",
    "week",
    "qty",
]


def round_half_ceiling(x: Column) -> Column:
    """JVM ``Math.round``: halves go towards +infinity."""
    return F.floor(x + 0.5)


def from_first_plan_week(promo: DataFrame) -> DataFrame:
    """Keep plans whose target week is at or after the first plan week of the table.

    The minimum is a scalar subquery, so no data reaches the driver.
    """
    first_plan = promo.select(F.min("planweek")).scalar()
    return promo.where(F.col("targetweek") >= first_plan)


def repaired_list_price(promo: DataFrame) -> DataFrame:
    """One list price per (productgroup, item).

    If any price of the item is 0: the sum of its prices over the number of its
    positive prices, or 0 when none is positive.  Otherwise the price of its
    first row by (targetweek, planweek, map_price).  Built from partial
    aggregates, so a hot item costs no more than a cold one.
    """
    first = F.min_by("map_price", F.struct("targetweek", "planweek", "map_price"))
    positives = F.count_if(F.col("map_price") > 0)
    return promo.groupBy("productgroup", "item").agg(
        F.when(
            F.bool_or(F.col("map_price") == 0),
            F.when(positives > 0, F.sum("map_price") / positives).otherwise(F.lit(0.0)),
        )
        .otherwise(first)
        .alias("_price")
    )


def promotion_prices(df: DataFrame, price: Column, factor: float = 0.9) -> DataFrame:
    """Recompute ir, pmap, pmap10 and pro_percent from the repaired list price."""
    zero = price == 0
    pmap = price - F.col("ir")
    u = F.lit(factor) * pmap
    return df.withColumns(
        {
            "map_price": price,
            "ir": F.when(zero, F.lit(0.0)).otherwise(F.col("ir")),
            "pmap": F.when(zero, F.lit(0.0)).otherwise(pmap),
            "pmap10": F.when(zero, F.lit(0.0)).otherwise(round_half_ceiling(u).cast("double")),
            "pro_percent": F.when(zero | (pmap == 0), F.lit(0.0)).otherwise(1 - u / price),
        }
    )


def repair_promotions(promo: DataFrame) -> DataFrame:
    """Trim to the first plan week, repair list prices and recompute derived prices."""
    kept = from_first_plan_week(promo.select(*PLAN_COLUMNS))
    prices = repaired_list_price(kept)
    joined = kept.join(prices, ["productgroup", "item"], "inner")
    return promotion_prices(joined, F.col("_price")).select(*PLAN_COLUMNS)


def latest_plans(plans: DataFrame) -> DataFrame:
    """One plan per account, item and target week: the latest plan week.

    Ties on plan week go to the smaller ir, then the smaller pmap10.  A
    ``max_by`` aggregate (partial on the map side) instead of a window, so a hot
    key is combined before the shuffle.
    """
    rank = F.struct(
        F.col("planweek"), (-F.col("ir")).alias("nir"), (-F.col("pmap10")).alias("np10")
    )
    others = [c for c in PLAN_COLUMNS if c not in PLAN_KEYS]
    picked = plans.groupBy(*PLAN_KEYS).agg(F.max_by(F.struct(*others), rank).alias("_p"))
    return picked.select(*PLAN_KEYS, *[F.col(f"_p.{c}").alias(c) for c in others])


def attach_promotions(
    sales: DataFrame, plans: DataFrame, keep: list[str] | None = None, in_place: bool = False
) -> DataFrame:
    """Left-join plans to valid-week sales rows and flag the matches.

    One output row per matching plan (several plan weeks for one target week
    repeat the sales row); unmatched rows get zero prices and flag ``N``.
    The join is a plain equi-join: AQE turns it into a broadcast join only when
    the plan side is measured small at run time, otherwise it stays sort-merge
    and its skew handling splits a hot key.  ``keep`` names extra sales
    columns to carry through.

    ``in_place`` is for sales that are partitioned by ``ITEM_KEYS``: they are joined by these and
    the weeks are compared inside, so the sales stay where they are, also for windows over series.
    """
    keep = list(keep or [])
    s = valid_weeks_only(sales).select(
        "regionseg1",
        "productseg2",
        "regionseg2",
        "regionseg3",
        "productseg3",
        "yearweek",
        year_of("yearweek").alias("year"),
        week_of("yearweek").alias("week"),
        "qty",
        *keep,
    )
    p = plans.select(*SALES_TO_PLAN.values(), *PRICE_COLUMNS, F.lit(True).alias("_matched"))
    same = [F.col(k) == F.col(SALES_TO_PLAN[k]) for k in ITEM_KEYS]
    if in_place:  # an equality would become a key of the join, which would then move the sales
        same += [F.col("targetweek") >= F.col("yearweek"), F.col("targetweek") <= F.col("yearweek")]
    else:
        same.append(F.col("targetweek") == F.col("yearweek"))
    joined = s.join(p, same, "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        *SALES_COLUMNS,
        *[F.when(matched, F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in PRICE_COLUMNS],
        F.when(matched, F.lit("Y")).otherwise(F.lit("N")).alias("promotion_check"),
        *keep,
    )


def valid_weeks_only(df: DataFrame) -> DataFrame:
    return df.where(is_valid_yearweek("yearweek"))


def promotion_lift(joined: DataFrame, keys: tuple[str, ...] = ("regionseg1", "productseg2")) -> DataFrame:
    """Mean weekly quantity with and without a matched promotion, and their ratio."""
    promo = F.col("promotion_check") == "Y"
    plain = F.col("promotion_check") == "N"
    out = joined.groupBy(*keys).agg(
        F.count_if(promo).alias("promo_rows"),
        F.count_if(plain).alias("plain_rows"),
        F.avg(F.when(promo, F.col("qty"))).alias("promo_avg_qty"),
        F.avg(F.when(plain, F.col("qty"))).alias("plain_avg_qty"),
    )
    return out.withColumn(
        "lift",
        F.when(F.col("plain_avg_qty") != 0, F.col("promo_avg_qty") / F.col("plain_avg_qty")),
    )

