"""Purchase behaviour per customer and per customer and category.

Valid orders are those neither cancelled nor returned. The customer summary
counts the way the published purchase figures do: orders are joined to their
lines before order amounts are summed, so an order with k lines counts k times
in every sum, mean, ratio and mode (one time if it has no lines). Distinct
order counts are not affected. ``order_summary_by_order`` is the corrected
variant that counts each order once.

Plan shape: lines are reduced map-side to one row per (order, category) before
they are shuffled, so even an order holding a huge share of all lines moves as
a handful of rows; order-level line counts are a second, small aggregate over
that. Only order-grain rows are then shuffled by customer, and every customer
aggregate is partial (map-side) first, so a customer holding a third of all
orders does not overload one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF, Clock
from clientele.functions.columns import as_money, ntz, round_half_away
from clientele.operators.aggregates import weighted_modes


def valid_orders(orders: DataFrame) -> DataFrame:
    return orders.where(~F.col("is_cancelled_or_returned"))


def lines_by_order_category(items: DataFrame) -> DataFrame:
    """Order lines reduced to one row per (order, category), null category included."""
    return (
        items.groupBy("order_id", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_line_total").alias("spend"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("unit_price").alias("unit_price_sum"),
            F.count_if("is_discounted").alias("discounted_lines"),
        )
    )


def lines_per_order(items: DataFrame) -> DataFrame:
    return lines_by_order_category(items).groupBy("order_id").agg(F.sum("lines").alias("line_count"))


def order_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Valid orders with ``w``, the number of rows each contributes to line-weighted measures."""
    return (
        valid_orders(orders)
        .join(lines_per_order(items), "order_id", "left")
        .withColumn("w", F.coalesce(F.col("line_count"), F.lit(1)).cast("bigint"))
    )


def order_summary(orders: DataFrame, items: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer purchase summary, line-weighted as described in the module notes.

    ``distinct_categories_purchased`` is left to :func:`category_purchases`; see
    :func:`order_summary_with_categories`.
    """
    clock = Clock(as_of)
    since_90 = ntz(clock.today_start - timedelta(days=90))
    since_30 = ntz(clock.today_start - timedelta(days=30))
    rows = order_rows(orders, items)
    w = F.col("w")
    net = F.col("net_revenue")
    in90 = F.coalesce(F.col("order_date") >= since_90, F.lit(False))
    in30 = F.coalesce(F.col("order_date") >= since_30, F.lit(False))
    hour_known = F.col("order_hour").isNotNull()
    summary = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(in90).alias("orders_last_90d"),
        F.count_if(in30).alias("orders_last_30d"),
        as_money(F.sum(net * w)).alias("total_revenue"),
        as_money(F.coalesce(F.sum(F.when(in90, net * w)), F.lit(0))).alias("revenue_last_90d"),
        as_money(F.coalesce(F.sum(F.when(in30, net * w)), F.lit(0))).alias("revenue_last_30d"),
        F.sum(w).alias("joined_rows"),
        F.max(net).alias("max_order_value"),
        F.min(net).alias("min_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if("has_promo").alias("promo_orders"),
        F.sum(F.when(F.col("is_discounted"), w).otherwise(0)).alias("discounted_orders"),
        as_money(F.sum(F.col("discount_amount") * w)).alias("total_discount_amount"),
        F.sum(F.when(hour_known, F.col("order_hour") * w)).alias("_hour_sum"),
        F.sum(F.when(hour_known, w)).alias("_hour_rows"),
        F.sum(F.when(F.col("order_day_of_week").isin(0, 6), w).otherwise(0)).alias("weekend_orders"),
    )
    joined = F.col("joined_rows").cast("double")
    modes = weighted_modes(
        rows, "customer_id", {"channel": "preferred_channel", "payment_method": "preferred_payment_method"}, "w"
    )
    return (
        summary.join(modes, "customer_id", "left")
        .select(
            "customer_id",
            "total_orders",
            "orders_last_90d",
            "orders_last_30d",
            "total_revenue",
            "revenue_last_90d",
            "revenue_last_30d",
            (F.col("total_revenue").cast("double") / joined).alias("avg_order_value"),
            "max_order_value",
            "min_order_value",
            "first_order_date",
            "last_order_date",
            F.datediff(F.lit(clock.today), F.to_date("last_order_date")).alias("recency_days"),
            "promo_orders",
            "discounted_orders",
            (F.col("discounted_orders") / joined).alias("discount_ratio"),
            "total_discount_amount",
            round_half_away(F.col("_hour_sum") / F.col("_hour_rows"), 0).alias("avg_order_hour"),
            "weekend_orders",
            (F.col("weekend_orders") / joined).alias("weekend_order_ratio"),
            F.lit(0).cast("bigint").alias("returned_orders"),
            F.lit(0.0).alias("return_rate"),
            "preferred_channel",
            "preferred_payment_method",
        )
    )


def category_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (customer, category) over valid orders: orders, spend, units, mean unit price, discounted lines.

    Lines with a null category are dropped; lines of unknown orders do not count.
    """
    oc = lines_by_order_category(items).where(F.col("category").isNotNull())
    return (
        oc.join(valid_orders(orders).select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "category")
        .agg(
            F.count(F.lit(1)).alias("orders_in_category"),
            as_money(F.sum("spend")).alias("spend_in_category"),
            F.sum("units").cast("bigint").alias("units_in_category"),
            (F.sum("unit_price_sum").cast("double") / F.sum("lines")).alias(
                "avg_unit_price_in_category"
            ),
            F.sum("discounted_lines").cast("bigint").alias("discounted_items_in_category"),
        )
    )


def order_summary_with_categories(
    orders: DataFrame, items: DataFrame, purchases: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """:func:`order_summary` plus the number of distinct purchased categories."""
    cats = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_categories_purchased")
    )
    return order_summary(orders, items, as_of).join(cats, "customer_id", "left").withColumn(
        "distinct_categories_purchased",
        F.coalesce(F.col("distinct_categories_purchased"), F.lit(0)).cast("bigint"),
    )


def order_summary_by_order(orders: DataFrame) -> DataFrame:
    """Corrected summary: each order counts once and returns are measured over all orders."""
    valid = ~F.col("is_cancelled_or_returned")
    agg = orders.groupBy("customer_id").agg(
        F.count_if(valid).alias("total_orders"),
        as_money(F.coalesce(F.sum(F.when(valid, F.col("net_revenue"))), F.lit(0))).alias(
            "total_revenue"
        ),
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if("is_returned").alias("returned_orders"),
    )
    return agg.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        F.when(
            F.col("total_orders") > 0,
            F.col("total_revenue").cast("double") / F.col("total_orders"),
        ).alias("avg_order_value"),
        "all_orders",
        "returned_orders",
        (F.col("returned_orders") / F.col("all_orders")).alias("return_rate"),
    )


def revenue_floor_violations(orders: DataFrame, floor: str = "-500.00") -> DataFrame:
    """Valid orders whose net revenue is strictly below ``floor``; a warning, not an error."""
    return valid_orders(orders).where(F.col("net_revenue") < F.lit(floor).cast("decimal(13,2)")).select(
        "order_id", "customer_id", "net_revenue"
    )


def order_value_quantiles_by_tier(
    orders: DataFrame, customers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid order net revenue per loyalty tier.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy) and merges sketches map-side, so a tier holding most
    orders costs no more memory than a small one.
    """
    joined = valid_orders(orders).select("customer_id", "net_revenue").join(
        customers.select("customer_id", "loyalty_tier"), "customer_id", "left"
    )
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("loyalty_tier")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "loyalty_tier",
            "orders",
            F.col("_q")[0].cast("decimal(13,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(13,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(13,2)").alias("p99"),
        )
    )
