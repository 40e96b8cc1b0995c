"""ML-ready feature tables derived from the profile.

Segmentation features are min-max scaled over all active customers. The
global minimum and maximum come from one aggregate whose result is a single
row, so broadcasting it is safe at any scale. A constant column scales to 0,
unlike ``MinMaxScaler`` which maps it to 0.5.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import capped, min_max_norm, ntz

#: Scaled segmentation columns: (output, profile column, inverted).
SEGMENTATION_SCALED = [
    ("frequency_norm", "total_orders", False),
    ("monetary_norm", "total_revenue", False),
    ("avg_order_value_norm", "avg_order_value", False),
    ("email_engagement_norm", "email_click_rate", False),
    ("session_activity_norm", "sessions_last_30d", False),
    ("category_diversity_norm", "category_entropy", False),
    ("recency_norm", "recency_days", True),
    ("conversion_propensity_norm", "cart_abandon_rate", True),
    ("price_sensitivity_norm", "discount_ratio", True),
]

SEGMENTATION_NORMS = [name for name, _, _ in SEGMENTATION_SCALED] + ["loyalty_norm"]

FRAUD_NORMS = [
    "failed_txn_rate_norm",
    "chargeback_rate_norm",
    "night_activity_norm",
    "card_velocity_norm",
    "device_velocity_norm",
    "geo_velocity_norm",
    "rapid_txn_norm",
    "device_sharing_norm",
    "fraud_signal_norm",
]

SEGMENTATION_RAW = [
    "loyalty_tier", "loyalty_tier_rank", "tenure_days", "tenure_band", "age_band", "region",
    "acquisition_channel", "recency_days", "total_orders", "total_revenue", "avg_order_value",
    "orders_last_90d", "email_click_rate", "sessions_last_30d", "category_entropy",
    "cart_abandon_rate", "discount_ratio", "customer_value_score", "churn_risk_score",
    "personalization_score", "risk_tier", "is_active", "revenue_last_90d", "email_open_rate", "top_category_1",
    "preferred_channel", "time_of_day_preference", "fraud_signal_count",
]


def segmentation_features(
    profile: DataFrame, as_of: datetime = DEFAULT_AS_OF, scale_over: DataFrame | None = None
) -> DataFrame:
    """Ten scaled behaviour features for active customers.

    ``scale_over`` is the population the minimum and maximum come from; by
    default the active customers of ``profile``. An incremental refresh passes
    the full active population while scaling only the newer rows.
    """
    active = profile.where(F.col("is_active"))
    population = (scale_over if scale_over is not None else profile).where(F.col("is_active"))
    stats = population.agg(
        *[F.min(F.col(src).cast("double")).alias(f"_lo_{src}") for _, src, _ in SEGMENTATION_SCALED],
        *[F.max(F.col(src).cast("double")).alias(f"_hi_{src}") for _, src, _ in SEGMENTATION_SCALED],
    )
    scaled = [
        min_max_norm(F.col(src), F.col(f"_lo_{src}"), F.col(f"_hi_{src}"), inv).alias(name)
        for name, src, inv in SEGMENTATION_SCALED
    ]
    return active.crossJoin(F.broadcast(stats)).select(
        "customer_id",
        "customer_sk",
        *[F.col(c) for c in SEGMENTATION_RAW],
        *scaled,
        (F.col("loyalty_tier_rank") / F.lit(4.0)).alias("loyalty_norm"),
        ntz(as_of).alias("feature_created_at"),
        F.col("refreshed_at"),
    )


def fraud_features(profile: DataFrame, signals: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nine scaled payment-risk features for every customer, plus the raw signals behind them."""
    sig = signals.select(
        "customer_id",
        "max_customers_per_device",
        "rapid_repeat_txn_count",
        "unique_countries_7d",
        "unique_cities_7d",
    )
    j = profile.join(sig, "customer_id", "left")
    dev = F.coalesce(F.col("max_customers_per_device"), F.lit(1))
    rapid = F.coalesce(F.col("rapid_repeat_txn_count"), F.lit(0))
    return j.select(
        "customer_id",
        "customer_sk",
        "total_transactions",
        "total_txn_amount",
        "avg_txn_amount",
        "failed_txn_rate",
        "chargeback_rate",
        "chargeback_count",
        "refund_rate",
        "night_activity_ratio",
        "unique_cards_30d",
        "unique_devices_30d",
        "unique_countries_30d",
        dev.cast("bigint").alias("max_customers_per_device"),
        rapid.cast("bigint").alias("rapid_repeat_txn_count"),
        F.coalesce(F.col("unique_countries_7d"), F.lit(0)).cast("bigint").alias("unique_countries_7d"),
        F.coalesce(F.col("unique_cities_7d"), F.lit(0)).cast("bigint").alias("unique_cities_7d"),
        "failed_txn_count_30d",
        "international_txn_count",
        "fraud_signal_count",
        "risk_tier",
        "high_failure_rate_flag",
        "has_chargeback_flag",
        "high_risk_device_flag",
        "multiple_cards_flag",
        "geo_velocity_flag",
        "rapid_txn_flag",
        "high_night_activity_flag",
        (F.col("international_txn_count") > 0).alias("has_international_txn"),
        F.col("failed_txn_rate").cast("double").alias("failed_txn_rate_norm"),
        F.col("chargeback_rate").cast("double").alias("chargeback_rate_norm"),
        F.col("night_activity_ratio").cast("double").alias("night_activity_norm"),
        capped("unique_cards_30d", 10).alias("card_velocity_norm"),
        capped("unique_devices_30d", 5).alias("device_velocity_norm"),
        capped("unique_countries_30d", 5).alias("geo_velocity_norm"),
        capped(rapid, 10).alias("rapid_txn_norm"),
        capped(dev, 20).alias("device_sharing_norm"),
        (F.col("fraud_signal_count") / F.lit(7.0)).alias("fraud_signal_norm"),
        ntz(as_of).alias("feature_created_at"),
        F.col("refreshed_at"),
    )


def price_segment(price: Column) -> Column:
    return (
        F.when(price >= 200, "premium").when(price >= 100, "mid").when(price >= 50, "value").otherwise("budget")
    )


def discount_sensitivity(ratio: Column) -> Column:
    return F.when(ratio >= 0.7, "high").when(ratio >= 0.4, "medium").when(ratio >= 0.1, "low").otherwise("none")


def email_engagement_tier(rate: Column) -> Column:
    return (
        F.when(rate >= 0.3, "highly_engaged")
        .when(rate >= 0.1, "engaged")
        .when(rate >= 0.05, "low_engaged")
        .otherwise("unengaged")
    )


def purchase_frequency_tier(orders_90d: Column) -> Column:
    return (
        F.when(orders_90d >= 10, "very_frequent")
        .when(orders_90d >= 5, "frequent")
        .when(orders_90d >= 2, "occasional")
        .when(orders_90d >= 1, "rare")
        .otherwise("inactive")
    )


def behavior_tiers() -> list[Column]:
    """Price segment, discount sensitivity, e-mail engagement and purchase frequency labels."""
    c = F.col
    return [
        price_segment(c("avg_price_point")).alias("price_segment"),
        discount_sensitivity(c("discount_ratio")).alias("discount_sensitivity"),
        email_engagement_tier(c("email_click_rate")).alias("email_engagement_tier"),
        purchase_frequency_tier(c("orders_last_90d")).alias("purchase_frequency_tier"),
    ]


def next_best_action() -> list[Column]:
    """Recommended channel, send-time window and offer type; the first matching rule wins."""
    c = F.col
    channel = (
        F.when(c("preferred_campaign_type").isNotNull(), c("preferred_campaign_type"))
        .when(c("email_click_rate") >= 0.1, "email")
        .when(c("sessions_last_7d") >= 5, "push")
        .otherwise("email")
    )
    tod = c("time_of_day_preference")
    send_time = (
        F.when(tod == "morning", "07:00-10:00")
        .when(tod == "afternoon", "12:00-15:00")
        .when(tod == "evening", "18:00-21:00")
        .otherwise("10:00-12:00")
    )
    offer = (
        F.when(c("discount_ratio") >= 0.7, "discount_offer")
        .when(c("top_category_1_score") >= 0.5, "category_recommendation")
        .when(c("cart_abandon_rate") >= 0.6, "cart_recovery")
        .when(c("churn_risk_score") >= 70, "winback_offer")
        .when(c("customer_value_score") >= 75, "loyalty_reward")
        .otherwise("new_arrival")
    )
    return [
        channel.alias("recommended_channel"),
        send_time.alias("recommended_send_time"),
        offer.alias("recommended_offer_type"),
    ]


def personalization_features(
    profile: DataFrame, top: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Wide per-customer personalization row: demographics, affinity, channel, timing,
    engagement, purchase, scores, behaviour tiers and next best action.
    """
    spends = top.select("customer_id", "top_category_1_spend", "top_category_2_spend", "top_category_3")
    j = profile.drop("top_category_3").join(spends, "customer_id", "left")
    return j.select(
        "customer_id",
        "customer_sk",
        "age_band",
        "gender",
        "region",
        "city",
        "state",
        "loyalty_tier",
        "loyalty_tier_rank",
        "tenure_days",
        "tenure_band",
        "acquisition_channel",
        "is_active",
        "top_category_1",
        "top_category_2",
        "top_category_3",
        "top_category_1_score",
        "top_category_2_score",
        F.col("distinct_categories_browsed").alias("category_count"),
        F.coalesce(F.col("top_category_1_spend"), F.lit(0)).cast("decimal(38,2)").alias("top_category_1_spend"),
        F.coalesce(F.col("top_category_2_spend"), F.lit(0)).cast("decimal(38,2)").alias("top_category_2_spend"),
        "category_entropy",
        "overall_discount_item_ratio",
        "avg_price_point",
        "most_browsed_category",
        "preferred_channel",
        "preferred_device",
        "preferred_campaign_type",
        "preferred_payment_method",
        "time_of_day_preference",
        "weekday_preference",
        "email_open_rate",
        "email_click_rate",
        "email_conversion_rate",
        "total_sessions",
        "sessions_last_7d",
        "sessions_last_30d",
        "cart_abandon_rate",
        "cart_to_purchase_rate",
        "avg_session_duration_seconds",
        "avg_product_views_per_session",
        "total_searches",
        "total_campaigns_received",
        "total_orders",
        "orders_last_90d",
        "revenue_last_90d",
        "avg_order_value",
        "discount_ratio",
        "recency_days",
        "customer_value_score",
        "churn_risk_score",
        "personalization_score",
        *behavior_tiers(),
        *next_best_action(),
        ntz(as_of).alias("feature_created_at"),
        F.col("refreshed_at"),
    )
