"""Marts: customer dimension, fact tables, the wide customer profile and its scores.

The profile is one row per customer of the dimension. Every summary it joins
is already aggregated to customer grain, so the six joins are one-to-one on
``customer_id``; adaptive execution broadcasts a side only when its measured
size is under the broadcast ceiling and otherwise sort-merges on the shared
hash partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import ntz
from clientele.operators.joins import look_up

DIMENSION_COLUMNS = [
    "customer_sk",
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "date_of_birth",
    "age_years",
    "age_band",
    "gender",
    "signup_date",
    "tenure_days",
    "tenure_band",
    "acquisition_channel",
    "region",
    "city",
    "state",
    "postal_code",
    "country",
    "loyalty_tier",
    "loyalty_tier_rank",
    "is_active",
    "last_updated_at",
]


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 key."""
    return F.md5(F.col(c) if isinstance(c, str) else c)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per clean customer with a hashed surrogate key and its last update time."""
    return customers.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "*",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.col("_loaded_at").alias("last_updated_at"),
    ).select(*DIMENSION_COLUMNS)


def _with_customer_key(facts: DataFrame, dim: DataFrame, heavy: DataFrame | None) -> DataFrame:
    """Facts with the key of their customer; ``heavy`` names customers whose facts are too many for one task."""
    keys = dim.select("customer_id", "customer_sk")
    return facts.join(keys, "customer_id", "left") if heavy is None else look_up(facts, keys, "customer_id", heavy)


def order_facts(orders: DataFrame, dim: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Every clean order, cancelled and returned included; orphans keep a null customer key."""
    return _with_customer_key(orders, dim, heavy).select(
        "order_id",
        surrogate_key("order_id").alias("order_sk"),
        "customer_id",
        "customer_sk",
        *[c for c in orders.columns if c not in ("order_id", "customer_id")],
    )


def payment_facts(txns: DataFrame, dim: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Every clean payment, all statuses, with transaction and customer surrogate keys."""
    return _with_customer_key(txns, dim, heavy).select(
        "transaction_id",
        surrogate_key("transaction_id").alias("transaction_sk"),
        "customer_id",
        "customer_sk",
        *[c for c in txns.columns if c not in ("transaction_id", "customer_id")],
    )


def campaign_facts(campaigns: DataFrame, dim: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Every clean campaign response with response and customer surrogate keys."""
    return _with_customer_key(campaigns, dim, heavy).select(
        "campaign_response_id",
        surrogate_key("campaign_response_id").alias("campaign_response_sk"),
        "customer_id",
        "customer_sk",
        *[c for c in campaigns.columns if c not in ("campaign_response_id", "customer_id")],
    )


def _z(name: str, default=0) -> Column:
    return F.coalesce(F.col(name), F.lit(default)).alias(name)


def recency_factor(recency: Column) -> Column:
    return (
        F.when(recency <= 7, 1.0)
        .when(recency <= 30, 0.8)
        .when(recency <= 90, 0.5)
        .when(recency <= 180, 0.2)
        .otherwise(0.0)
    )


def value_score() -> Column:
    """0-100 value: recency, 90-day orders and revenue, click rate, 30-day sessions; clamped."""
    c = F.col
    raw = (
        F.lit(25.0) * recency_factor(c("recency_days"))
        + F.lit(25.0) * F.least(c("orders_last_90d") / F.lit(10.0), F.lit(1.0))
        + F.lit(30.0) * F.least(c("revenue_last_90d").cast("double") / F.lit(5000.0), F.lit(1.0))
        + F.lit(10.0) * c("email_click_rate")
        + F.lit(10.0) * F.least(c("sessions_last_30d") / F.lit(20.0), F.lit(1.0))
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))


def dormancy_factor(recency: Column) -> Column:
    return F.when(recency > 180, 1.0).when(recency > 90, 0.6).when(recency > 30, 0.2).otherwise(0.0)


def churn_score() -> Column:
    """0-100 churn risk: dormancy, lack of recent orders, discounts, payment failures, abandonment."""
    c = F.col
    raw = (
        F.lit(30.0) * dormancy_factor(c("recency_days"))
        + F.lit(20.0) * (F.lit(1.0) - F.least(c("orders_last_90d") / F.lit(5.0), F.lit(1.0)))
        + F.lit(20.0) * c("discount_ratio")
        + F.lit(15.0) * F.least(c("failed_txn_rate"), F.lit(1.0))
        + F.lit(15.0) * F.least(c("cart_abandon_rate"), F.lit(1.0))
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))


def personalization_score() -> Column:
    """Integer readiness: top category 30; sessions 25/10; campaign sends 25/10; orders 20/10."""
    c = F.col
    return (
        F.when(c("top_category_1").isNotNull(), 30).otherwise(0)
        + F.when(c("total_sessions") > 5, 25).when(c("total_sessions") > 0, 10).otherwise(0)
        + F.when(c("total_campaigns_received") > 3, 25)
        .when(c("total_campaigns_received") > 0, 10)
        .otherwise(0)
        + F.when(c("total_orders") > 5, 20).when(c("total_orders") > 0, 10).otherwise(0)
    ).cast("int")


#: Profile columns that default to 0 when a customer is missing from a summary.
PROFILE_ZERO_DEFAULTS = [
    "total_orders", "total_revenue", "avg_order_value", "max_order_value", "orders_last_90d",
    "orders_last_30d", "revenue_last_90d", "revenue_last_30d", "discount_ratio", "return_rate",
    "returned_orders", "promo_orders", "weekend_order_ratio", "distinct_categories_purchased",
    "total_sessions", "sessions_last_30d", "sessions_last_7d", "avg_session_duration_seconds",
    "avg_product_views_per_session", "total_product_views", "total_searches",
    "cart_abandon_rate", "cart_to_purchase_rate", "top_category_1_score",
    "top_category_2_score", "distinct_categories_browsed", "category_entropy",
    "overall_discount_item_ratio", "avg_price_point", "total_campaigns_received",
    "campaigns_opened", "campaigns_clicked", "campaigns_converted", "email_open_rate",
    "email_click_rate", "email_conversion_rate", "total_campaign_revenue",
    "total_transactions", "total_txn_amount", "avg_txn_amount", "failed_txn_rate",
    "chargeback_rate", "chargeback_count", "refund_count", "refund_rate",
    "failed_txn_count_30d", "unique_cards_30d", "unique_devices_30d", "unique_countries_30d",
    "night_activity_ratio", "international_txn_count", "fraud_signal_count",
]


def with_defaults(joined: DataFrame) -> DataFrame:
    """Values of customers that a summary lacks: 0, false, the risk tier ``NORMAL``, a recency of 999."""
    zero = set(PROFILE_ZERO_DEFAULTS)
    flags = {
        "high_risk_device_flag", "multiple_cards_flag", "geo_velocity_flag", "rapid_txn_flag",
        "has_chargeback_flag", "high_failure_rate_flag", "high_night_activity_flag",
    }
    cols = []
    for name in joined.columns:
        if name in zero:
            cols.append(_z(name, 0))
        elif name in flags:
            cols.append(_z(name, False))
        elif name in ("recency_days", "days_since_last_session"):
            cols.append(_z(name, 999))
        elif name == "risk_tier":
            cols.append(_z(name, "NORMAL"))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


PAYMENT_COLUMNS = (
    "total_transactions", "total_txn_amount", "avg_txn_amount", "failed_txn_rate", "chargeback_rate", "chargeback_count",
    "refund_count", "refund_rate", "failed_txn_count_30d", "unique_cards_30d", "unique_devices_30d", "unique_countries_30d",
    "night_activity_ratio", "international_txn_count",
)
RISK_COLUMNS = (
    "fraud_signal_count", "risk_tier", "high_risk_device_flag", "multiple_cards_flag", "geo_velocity_flag", "rapid_txn_flag",
    "has_chargeback_flag", "high_failure_rate_flag", "high_night_activity_flag",
)


def payment_profile(dim: DataFrame, payment_summary: DataFrame, risk: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The payment and fraud columns of the profile alone, for jobs that need no other."""
    joined = (
        dim.select("customer_sk", "customer_id")
        .join(payment_summary.select("customer_id", *PAYMENT_COLUMNS), "customer_id", "left")
        .join(risk.select("customer_id", *RISK_COLUMNS), "customer_id", "left")
    )
    return with_defaults(joined).withColumn("refreshed_at", ntz(as_of))


def customer_profile(
    dim: DataFrame,
    order_summary: DataFrame,
    session_summary: DataFrame,
    top: DataFrame,
    diversity: DataFrame,
    campaign_summary: DataFrame,
    payment_summary: DataFrame,
    risk: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The wide 96-column profile: identity, RFM, purchase, digital, affinity, campaign,
    payment and fraud blocks, three scores and the refresh stamp.

    Missing numbers become 0, flags false, the risk tier ``NORMAL`` and both
    recencies 999; labels and dates stay null.
    """
    o = order_summary.select(
        "customer_id", "recency_days", "total_orders", "total_revenue", "avg_order_value",
        "max_order_value", "orders_last_90d", "orders_last_30d", "revenue_last_90d",
        "revenue_last_30d", "first_order_date", "last_order_date", "discount_ratio", "return_rate",
        "returned_orders", "promo_orders", "weekend_order_ratio", "preferred_channel",
        "preferred_payment_method",
    )
    s = session_summary.select(
        "customer_id", "total_sessions", "sessions_last_30d", "sessions_last_7d",
        "avg_session_duration_seconds", "avg_product_views_per_session", "total_product_views",
        "total_searches", "cart_abandon_rate", "cart_to_purchase_rate", "preferred_device",
        "time_of_day_preference", "weekday_preference", "most_browsed_category",
        "last_session_date", "days_since_last_session",
    )
    top_cols = top.select(
        "customer_id", "top_category_1", "top_category_2", "top_category_3",
        "top_category_1_score", "top_category_2_score",
    )
    div_cols = diversity.select(
        "customer_id",
        F.col("distinct_categories_purchased").alias("distinct_categories_browsed"),
        "category_entropy", "overall_discount_item_ratio", "avg_price_point",
    )
    camp = campaign_summary.select(
        "customer_id", "total_campaigns_received", "campaigns_opened", "campaigns_clicked",
        "campaigns_converted", "email_open_rate", "email_click_rate", "email_conversion_rate",
        "total_campaign_revenue", "preferred_campaign_type",
    )
    t = payment_summary.select(
        "customer_id",
        *PAYMENT_COLUMNS,
        F.col("preferred_payment_method").alias("preferred_payment_method_txn"),
    )
    f = risk.select("customer_id", *RISK_COLUMNS)
    identity = dim.select(
        "customer_sk", "customer_id", "full_name", "email", "age_band", "gender", "region", "city",
        "state", "acquisition_channel", "loyalty_tier", "loyalty_tier_rank", "tenure_days",
        "tenure_band", "signup_date", "is_active",
    )
    joined = (
        identity.join(o, "customer_id", "left")
        .join(s, "customer_id", "left")
        .join(top_cols, "customer_id", "left")
        .join(div_cols, "customer_id", "left")
        .join(camp, "customer_id", "left")
        .join(t, "customer_id", "left")
        .join(f, "customer_id", "left")
    )
    # Purchased categories per customer are the rows of its affinity, so the
    # count is taken from the diversity summary instead of a second pass over lines.
    joined = joined.withColumn("distinct_categories_purchased", F.col("distinct_categories_browsed"))
    filled = with_defaults(joined)
    return filled.select(
        "*",
        value_score().alias("customer_value_score"),
        churn_score().alias("churn_risk_score"),
        personalization_score().alias("personalization_score"),
        ntz(as_of).alias("refreshed_at"),
    )
