"""Category affinity: what each customer browses and buys, and how concentrated it is.

A customer's categories are bounded by the catalogue's category list, so the
per-customer windows here (share of spend, rank) run over a handful of rows
per customer, never over raw events or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROWSE_SATURATION = 50.0
SPEND_WEIGHT = 0.7
BROWSE_WEIGHT = 0.3


def category_browsing(events: DataFrame) -> DataFrame:
    """Product views per (customer, category); the blank-id customer '' is its own customer."""
    return (
        events.where(
            F.col("is_product_view") & F.col("customer_id").isNotNull() & F.col("category").isNotNull()
        )
        .groupBy("customer_id", "category")
        .agg(F.count(F.lit(1)).alias("browse_count"))
    )


def category_affinity(purchases: DataFrame, browsing: DataFrame) -> DataFrame:
    """Score each purchased category by spend share and browsing; browse-only categories are absent."""
    total = F.sum("spend_in_category").over(Window.partitionBy("customer_id"))
    share = F.when(total > 0, F.col("spend_in_category").cast("double") / total.cast("double")).otherwise(
        0.0
    )
    browse = F.when(
        F.col("browse_count").isNotNull(),
        F.least(F.col("browse_count") / F.lit(BROWSE_SATURATION), F.lit(1.0)),
    ).otherwise(0.0)
    return (
        purchases.join(browsing, ["customer_id", "category"], "left")
        .select("*", share.alias("category_spend_share"), browse.alias("browse_score"))
        .withColumn(
            "affinity_score",
            F.lit(SPEND_WEIGHT) * F.col("category_spend_share")
            + F.lit(BROWSE_WEIGHT) * F.col("browse_score"),
        )
    )


def top_categories(affinity: DataFrame) -> DataFrame:
    """Each customer's three best categories by affinity, pivoted to columns; ties by category name."""
    w = Window.partitionBy("customer_id").orderBy(F.col("affinity_score").desc(), F.col("category"))
    ranked = affinity.withColumn("category_rank", F.row_number().over(w)).where("category_rank <= 3")

    def at(rank: int, col: str):
        return F.max(F.when(F.col("category_rank") == rank, F.col(col)))

    return ranked.groupBy("customer_id").agg(
        at(1, "category").alias("top_category_1"),
        at(2, "category").alias("top_category_2"),
        at(3, "category").alias("top_category_3"),
        at(1, "affinity_score").alias("top_category_1_score"),
        at(2, "affinity_score").alias("top_category_2_score"),
        at(3, "affinity_score").alias("top_category_3_score"),
        at(1, "spend_in_category").alias("top_category_1_spend"),
        at(2, "spend_in_category").alias("top_category_2_spend"),
    )


def category_diversity(affinity: DataFrame) -> DataFrame:
    """Per customer over all categories: count, spend entropy, discounted-line ratio, mean price point."""
    share = F.col("category_spend_share")
    agg = affinity.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_categories_purchased"),
        F.sum(F.when(share > 0, share * F.log(share))).alias("_plogp"),
        F.sum("discounted_items_in_category").alias("_disc"),
        F.sum("units_in_category").alias("_units"),
        F.avg("avg_unit_price_in_category").alias("avg_price_point"),
    )
    return agg.select(
        "customer_id",
        "distinct_categories_purchased",
        (F.lit(0.0) - F.coalesce(F.col("_plogp"), F.lit(0.0)) + F.lit(0.0)).alias("category_entropy"),
        F.when(F.col("_units") != 0, F.col("_disc") / F.col("_units")).alias(
            "overall_discount_item_ratio"
        ),
        "avg_price_point",
    )
