"""Runnable jobs: each takes a session and the folder holding the raw feeds.

Every job reads the raw feeds under ``data_dir`` (``<name>.parquet`` per
table), derives what it needs with the operators of :mod:`clientele.operators`
and returns a ``DataFrame`` with the job's published columns. Jobs that
maintain stored tables write them under the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir, scratch_path
from clientele.operators import (
    buyers,
    campaigns,
    cleaning,
    features,
    graph,
    history,
    metrics,
    ml,
    orders,
    payments,
    quality,
    recommendations,
    sessions,
)
from clientele.plans.build import SUMMARY_READS, CustomerBuild, daily_build
from clientele.plans.maintenance import audit_records, refresh_feature_table, snapshot_history
from clientele.sources import segments
from clientele.sources.raw import RAW_TABLES, RawTables
from clientele.sources.tables import append_table, write_table


def _build(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> CustomerBuild:
    """A build whose every table is derived lazily in one plan (single-output jobs)."""
    return CustomerBuild(spark, data_dir, as_of)


def _summaries(spark: SparkSession, data_dir: str, **reads: tuple[str, ...]) -> CustomerBuild:
    """A build for jobs on customer summaries, which reads only their raw columns, or fewer where ``reads`` says so."""
    return CustomerBuild(spark, data_dir, reads={**SUMMARY_READS, **reads})


#: Tables staged by jobs that read them from several actions or plan branches.
PROFILE = frozenset({"fct_customer_value"})
FEATURES = frozenset({"feat_customer_segmentation", "feat_fraud_behavior"})


def _staged(
    spark: SparkSession, data_dir: str, stage: frozenset[str], as_of: datetime | None = None
) -> CustomerBuild:
    """A build that writes the named tables once under the checkpoint folder and reads them back."""
    return CustomerBuild(
        spark, data_dir, as_of, stage_dir=scratch_path(spark, "staging"), stage=stage, reads=SUMMARY_READS
    )


# Cleaned views

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers deduplicated to the newest delivery, with standardised labels, tier rank, age band and tenure band."""
    return _build(spark, data_dir).customers.select(
        "customer_id", "email", "gender", "acquisition_channel", "loyalty_tier",
        "loyalty_tier_rank", "region", "state", "is_active", "age_years", "age_band",
        "tenure_days", "tenure_band",
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers deduplicated and typed, with net revenue, status flags and order weekday and hour."""
    return _build(spark, data_dir).orders.select(
        "order_id", "customer_id", "order_date", "order_status", "net_revenue", "is_discounted",
        "has_promo", "is_cancelled_or_returned", "is_returned", "order_day_of_week", "order_hour",
        "channel", "payment_method",
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines deduplicated, with gross and net line totals and discount and bulk flags."""
    return _build(spark, data_dir).order_items.select(
        "order_item_id", "order_id", "product_id", "category", "quantity", "unit_price",
        "gross_line_total", "net_line_total", "is_discounted", "is_bulk_purchase",
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue deduplicated, with margin, margin percent and price band rank."""
    return _build(spark, data_dir).products.select(
        "product_id", "category", "price_band", "price_band_rank", "gross_margin", "margin_pct",
        "is_active",
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts deduplicated, with status flags and night, high-value and international flags."""
    return _build(spark, data_dir).transactions.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "payment_status",
        "is_failed", "is_chargeback", "is_refunded", "is_authorized", "is_night_transaction",
        "is_high_value", "card_bin", "device_id", "geo_country", "is_international",
    )


def clean_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream events deduplicated (a redelivered event counts once), with calendar parts, time of day and event-type flags."""
    return _build(spark, data_dir).events.select(
        "event_id", "session_id", "customer_id", "event_type", "event_timestamp", "event_date",
        "event_hour", "event_day_of_week", "is_weekend", "time_of_day", "dwell_time_seconds",
        "category", "is_product_view", "is_add_to_cart", "is_purchase", "is_search",
        "is_checkout_start",
    )


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign responses deduplicated, with response flags, hours from send to each step and engagement level."""
    return _build(spark, data_dir).campaigns.select(
        "campaign_response_id", "customer_id", "campaign_id", "campaign_type", "is_opened",
        "is_clicked", "is_converted", "is_unsubscribed", "hours_to_open", "hours_to_click",
        "hours_to_convert", "engagement_level", "conversion_amount",
    )


def resolve_event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event's resolved user id (customer id, else anonymous browser id) and whether it was authenticated."""
    return _build(spark, data_dir).events.select("event_id", "resolved_user_id", "identity_type")


def latest_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event key, the newest delivery's load time and how many times the key was delivered, before any validation."""
    return cleaning.latest_delivery(RawTables(spark, data_dir).clickstream, "event_id")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: one row per clean customer with its MD5 surrogate key and last update time."""
    return _build(spark, data_dir).dimension.select(
        "customer_id", "customer_sk", "loyalty_tier", "is_active", "last_updated_at"
    )


def raw_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of each raw feed, sorted by table name, for load reconciliation."""
    raw = RawTables(spark, data_dir)
    return quality.table_row_counts({name: raw.table(name) for name in RAW_TABLES})


# Orders and categories

def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase summary over valid orders joined to their lines (line-weighted sums, as published)."""
    return _summaries(spark, data_dir).order_summary.select(
        "customer_id", "total_orders", "orders_last_90d", "total_revenue", "revenue_last_90d",
        "avg_order_value", "last_order_date", "recency_days", "distinct_categories_purchased",
        "discount_ratio", "preferred_channel",
    )


def customer_order_summary_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected purchase summary: each order counted once, returns measured over all orders."""
    return orders.order_summary_by_order(_summaries(spark, data_dir).orders)


def customer_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining per-customer order measures: promotions, order value range, discounts, order hour, weekend share, preferred payment method."""
    b = _summaries(spark, data_dir)
    return orders.order_summary(b.orders, b.order_items, b.as_of).select(
        "customer_id", "promo_orders", "max_order_value", "min_order_value", "first_order_date",
        "total_discount_amount", "discounted_orders", "avg_order_hour", "weekend_orders",
        "weekend_order_ratio", "returned_orders", "return_rate", "preferred_payment_method",
    )


def category_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product views per customer and category."""
    b = _summaries(
        spark, data_dir, raw_clickstream=("event_id", "customer_id", "event_timestamp", "event_type", "category")
    )
    return b.category_browsing


def category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and category over valid orders: orders, spend, units, mean unit price and discounted lines."""
    b = _summaries(
        spark, data_dir, raw_orders=("order_id", "customer_id", "order_status")
    )
    return b.category_purchases


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affinity of each purchased category: spend share blended with browsing intensity."""
    return _summaries(spark, data_dir).category_affinity.select(
        "customer_id", "category", "spend_in_category", "category_spend_share", "browse_score",
        "affinity_score",
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three best categories by affinity, pivoted to columns."""
    return _summaries(spark, data_dir).top_categories


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of purchased categories, spend entropy, discounted-line ratio and mean price point."""
    return _summaries(spark, data_dir).category_diversity


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact table (full refresh): every clean order with order and customer surrogate keys."""
    path = scratch_path(spark, "fct_orders")
    write_table(_build(spark, data_dir).order_facts, path)
    return spark.read.parquet(path).select(
        "order_id", "order_sk", "customer_id", "customer_sk", "order_status", "net_revenue"
    )


def revenue_floor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning check: valid orders whose net revenue is below -500."""
    return orders.revenue_floor_violations(_build(spark, data_dir).orders)


def order_value_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid order net revenue per loyalty tier."""
    b = _summaries(spark, data_dir)
    return orders.order_value_quantiles_by_tier(b.orders, b.customers)


def revenue_recency_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean recency per loyalty tier, customers without orders counting 0 and 999 days."""
    b = _summaries(spark, data_dir)
    return metrics.revenue_recency_by_tier(b.dimension, b.order_summary)


# Payments and fraud

def customer_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer payment volumes, failure, chargeback and refund rates, night share and 30-day card, device and country counts."""
    return _summaries(spark, data_dir).payment_summary.select(
        "customer_id", "total_transactions", "total_txn_amount", "failed_txn_count",
        "chargeback_count", "refund_count", "failed_txn_rate", "chargeback_rate", "refund_rate",
        "night_activity_ratio", "unique_cards_30d", "unique_devices_30d", "unique_countries_30d",
        "last_transaction_date",
    )


def customer_payment_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining per-customer payment measures: mean and largest amount, authorised, high-value, night and international counts, recent failures, preferred method."""
    return _summaries(spark, data_dir).payment_summary.select(
        "customer_id", "avg_txn_amount", "max_txn_amount", "authorized_txn_count",
        "high_value_txn_count", "night_txn_count", "international_txn_count",
        "failed_txn_count_30d", "preferred_payment_method",
    )


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device over the last 30 days: distinct customers and payments, to expose shared devices."""
    b = _summaries(
        spark, data_dir, raw_transactions=("transaction_id", "customer_id", "transaction_date", "device_id")
    )
    return payments.device_sharing(b.transactions, b.as_of)


def rapid_repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, payments made under 60 seconds after the previous one in the last 30 days."""
    b = _summaries(
        spark, data_dir, raw_transactions=("transaction_id", "customer_id", "transaction_date")
    )
    return payments.rapid_repeats(b.transactions, b.as_of)


def geo_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, distinct payment countries and cities in the last seven days."""
    b = _summaries(
        spark, data_dir, raw_transactions=("transaction_id", "customer_id", "transaction_date", "geo_country", "geo_city")
    )
    return payments.geo_velocity(b.transactions, b.as_of).select(
        "customer_id", "unique_countries_7d", "unique_cities_7d"
    )


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven strict fraud flags per paying customer with the device-sharing, repeat and 7-day country measures behind them."""
    return _summaries(spark, data_dir).fraud_signals.select(
        "customer_id", "max_customers_per_device", "rapid_repeat_txn_count", "unique_countries_7d",
        *payments.FLAG_COLUMNS,
    )


def fraud_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fraud flags set and the risk tier it maps to (HIGH, MEDIUM, LOW, NORMAL)."""
    return _summaries(spark, data_dir).fraud_risk.select("customer_id", "fraud_signal_count", "risk_tier")


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment fact table (full refresh): every clean payment with transaction and customer surrogate keys."""
    path = scratch_path(spark, "fct_transactions")
    write_table(_build(spark, data_dir).payment_facts, path)
    return spark.read.parquet(path).select(
        "transaction_id", "transaction_sk", "customer_id", "customer_sk", "amount", "payment_status"
    )


# Sessions and identity

def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticated events rolled up to one row per customer and session, with duration, counts and cart abandonment."""
    return _summaries(spark, data_dir).sessions.select(
        "customer_id", "session_id", "session_start", "session_end", "session_duration_seconds",
        "events_in_session", "total_dwell_seconds", "product_views", "add_to_cart_events",
        "purchase_events", "search_events", "checkout_starts", "session_start_hour",
        "is_weekend_session", "is_cart_abandoned",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer session counts, durations, cart abandonment and conversion, and recency of sessions."""
    return _summaries(spark, data_dir).session_summary.select(
        "customer_id", "total_sessions", "sessions_last_30d", "sessions_last_7d",
        "avg_session_duration_seconds", "avg_events_per_session", "total_add_to_cart",
        "total_cart_abandons", "total_purchases_from_sessions", "cart_abandon_rate",
        "cart_to_purchase_rate", "last_session_date", "days_since_last_session",
    )


def session_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer session preferences: longest session, views, dwell, searches, preferred device, channel, time of day, category and weekday or weekend."""
    return _summaries(spark, data_dir).session_summary.select(
        "customer_id", "max_session_duration_seconds", "avg_product_views_per_session",
        "avg_dwell_seconds_per_session", "total_product_views", "total_searches",
        "preferred_device", "preferred_channel", "time_of_day_preference",
        "most_browsed_category", "weekday_preference",
    )


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct resolved users per day."""
    b = _summaries(
        spark, data_dir, raw_clickstream=("event_id", "customer_id", "anonymous_id", "event_timestamp")
    )
    return sessions.daily_active_users(b.events)


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared anonymous browser ids: each customer's component and its size."""
    b = _summaries(
        spark, data_dir, raw_clickstream=("event_id", "customer_id", "anonymous_id", "event_timestamp")
    )
    return graph.identity_components(b.events)


# Campaigns

def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer campaign response: sends, opens, clicks, conversions, unsubscribes, rates, revenue and preferred type."""
    return _summaries(spark, data_dir).campaign_summary


def campaign_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign response fact table (full refresh) with response and customer surrogate keys."""
    path = scratch_path(spark, "fct_campaigns")
    write_table(_build(spark, data_dir).campaign_facts, path)
    return spark.read.parquet(path).select(
        "campaign_response_id", "campaign_response_sk", "customer_id", "customer_sk",
        "engagement_level",
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: sends, funnel counts, rates, revenue and median hours to open, for marketing review."""
    return campaigns.campaign_performance(_build(spark, data_dir).campaigns)


# Profile and scores

def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 96-column customer profile: identity, RFM, purchase, digital, affinity, campaign, payment and fraud blocks and three scores."""
    return _summaries(spark, data_dir).profile


def customer_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 0-100 value score from recency, recent orders and revenue, click rate and recent sessions."""
    return _summaries(spark, data_dir).profile.select("customer_id", "customer_value_score")


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 0-100 churn risk from dormancy, recent orders, discounts, payment failures and cart abandonment."""
    return _summaries(spark, data_dir).profile.select("customer_id", "churn_risk_score")


def personalization_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's integer readiness for personalization from affinity, sessions, campaign sends and orders."""
    return _summaries(spark, data_dir).profile.select("customer_id", "personalization_score")


def behavior_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's price segment, discount sensitivity, e-mail engagement and purchase frequency tiers."""
    return _summaries(spark, data_dir).profile.select("customer_id", *features.behavior_tiers())


def next_best_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recommended channel, send-time window and offer type by ordered rules."""
    return _summaries(spark, data_dir).profile.select("customer_id", *features.next_best_action())


# Feature tables and models

def segmentation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten scaled behaviour features for active customers, min-max scaled over all active customers."""
    return _summaries(spark, data_dir).segmentation_features.select(
        "customer_id", *features.SEGMENTATION_NORMS
    )


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine scaled payment-risk features for every customer, with the international flag and risk tier."""
    return _summaries(spark, data_dir).fraud_features.select(
        "customer_id", *features.FRAUD_NORMS, "has_international_txn", "risk_tier"
    )


def personalization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide personalization feature row per customer, with behaviour tiers and next best action."""
    return _summaries(spark, data_dir).personalization_features


def feature_norm_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation feature rows with any scaled column outside [0, 1]; correct features give none."""
    return quality.check_bounds(
        _summaries(spark, data_dir).segmentation_features, features.SEGMENTATION_NORMS
    ).select("customer_id", "bad_columns")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers clustered into six k-means segments, each cluster named from the segment catalog."""
    b = _staged(spark, data_dir, PROFILE | FEATURES)
    return ml.segment_customers(b.segmentation_features, segments.segment_catalog(spark)).select(
        "customer_id", "cluster_id", "segment_name"
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of each customer's scaled payment features."""
    return ml.isolation_forest_scores(_staged(spark, data_dir, FEATURES).fraud_features, features.FRAUD_NORMS)


def _refresh(spark: SparkSession, data_dir: str, name: str, make, active_only: bool = False) -> DataFrame:
    b = _staged(spark, data_dir, PROFILE)
    profile = b.profile
    return refresh_feature_table(
        spark, scratch_path(spark, name), lambda newer: make(b, newer, profile), profile,
        active_only=active_only,
    )


def segmentation_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental refresh of the segmentation feature table: newer profile rows, scaled over all active customers, upserted."""
    return _refresh(
        spark, data_dir, "feat_customer_segmentation",
        lambda b, newer, profile: features.segmentation_features(newer, b.as_of, scale_over=profile),
        active_only=True,
    )


def fraud_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental refresh of the fraud feature table, upserted on customer id."""
    return _refresh(
        spark, data_dir, "feat_fraud_behavior",
        lambda b, newer, profile: features.fraud_features(newer, b.fraud_signals, b.as_of),
    )


def personalization_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental refresh of the personalization feature table, upserted on customer id."""
    return _refresh(
        spark, data_dir, "feat_personalization",
        lambda b, newer, profile: features.personalization_features(newer, b.top_categories, b.as_of),
    )


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new buyers followed through later months: who buys again, and for how much."""
    return buyers.cohort_retention(_summaries(spark, data_dir).orders)


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers counted by grade of recency and frequency, for the heatmap on the segmentation dashboard."""
    ensure_checkpoint_dir(spark)
    return buyers.rfm_grades(_summaries(spark, data_dir).orders)


def activation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily activation feed (recommended channel, offer, send window per customer), partitioned by date and channel."""
    b = _summaries(spark, data_dir)
    path = scratch_path(spark, "activation_feed")
    feed = activation_rows(b)
    write_table(feed, path, partition_by=["feed_date", "recommended_channel"])
    return spark.read.parquet(path)


def activation_rows(b: CustomerBuild) -> DataFrame:
    """Per customer: recommended channel, offer and send window, stamped with the feed date."""
    return b.profile.select(
        "customer_id",
        "customer_sk",
        *features.next_best_action(),
        F.lit(b.clock.today).alias("feed_date"),
    )


# Metrics and exports

def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen headline metrics of the metric catalog over all customers."""
    return metrics.metrics(_summaries(spark, data_dir).profile)


def ratio_metrics_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate (fraud tier HIGH over active customers) and revenue per active customer per loyalty tier."""
    return metrics.ratio_metrics(_summaries(spark, data_dir).profile, ["loyalty_tier"])


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core customer metrics sliced by region and acquisition channel."""
    return metrics.metrics_by_dimension(_summaries(spark, data_dir).profile)


def metrics_by_last_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue and mean value score by the day of each customer's last order."""
    return metrics.metrics_by_last_order_day(_summaries(spark, data_dir).profile)


def metrics_by_last_order_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for every day of the calendar, days without customers included."""
    return metrics.metrics_by_last_order_day(_summaries(spark, data_dir).profile, segments.date_spine(spark))


def customer_history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every customer in the stored history."""
    return history.current_versions(RawTables(spark, data_dir).snapshots())


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between loyalty tiers by month, from the stored customer history."""
    return history.tier_moves(RawTables(spark, data_dir).snapshots())


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer's tier, region and channel of that time."""
    b = _build(spark, data_dir)
    return history.orders_as_of(b.orders, b.raw.snapshots())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per customer that are often ordered with what they have bought."""
    b = _build(spark, data_dir)
    return recommendations.recommend_products(b.orders, b.order_items, b.products)


def segment_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and missing segment ids of every stored segment catalog."""
    return quality.stored_catalog_findings(spark.read.parquet(f"{data_dir}/segment_catalog.parquet"))


def metrics_by_last_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by last order, every calendar month between the first and last present."""
    return metrics.metrics_by_time(_summaries(spark, data_dir).profile, "month", fill_gaps=True)


def semantic_view_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The semantic-view catalog's eighteen metrics by loyalty tier and risk tier."""
    b = _summaries(spark, data_dir)
    return metrics.semantic_view_metrics(b.profile, b.dimension, ["loyalty_tier", "risk_tier"])


def customer_semantic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the semantic view's facts and dimensions, for BI tools to aggregate freely."""
    b = _summaries(spark, data_dir)
    return metrics.semantic_view(b.profile, b.dimension)


def loyalty_tier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loyalty tier: customers, mean value and churn scores, percent in fraud tier HIGH and revenue, best value first."""
    return metrics.loyalty_tier_scorecard(_summaries(spark, data_dir).profile)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's eighteen headline KPIs with its own definitions and roundings."""
    return _summaries(spark, data_dir).kpi_summary()


def kpi_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's twelve label/value breakdowns by tier, age band and channel."""
    return _summaries(spark, data_dir).kpi_breakdowns()


def kpi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's JSON document of headline KPIs and breakdowns, written and returned as one row."""
    from clientele.sources.export import export_kpis

    b = _staged(spark, data_dir, PROFILE)
    return export_kpis(b.kpi_summary(), b.kpi_breakdowns(), scratch_path(spark, "kpi_export"), b.as_of)


# Quality

def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key values delivered more than once, per feed, compared exactly as stored."""
    return quality.duplicate_keys(_build(spark, data_dir).raw_tables())


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows missing each field the cleaning requires, all sixteen rules listed."""
    return quality.required_field_nulls(_build(spark, data_dir).raw_tables())


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned label values outside each column's accepted list, with counts and severity."""
    return quality.accepted_value_violations(_build(spark, data_dir).cleaned())


def orphan_customer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids in orders, payments and campaign responses that match no clean customer."""
    b = _build(spark, data_dir)
    return quality.orphan_customers(b.customers, b.orders, b.transactions, b.campaigns)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw feed's newest load time, its age and its freshness grade."""
    b = _build(spark, data_dir)
    return quality.source_freshness(b.raw_tables(), b.as_of)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One failure count and status per data-quality rule; errors block publication."""
    return CustomerBuild(spark, data_dir, stage_dir=scratch_path(spark, "quality")).quality_report()


def dq_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure records appended to the audit log for every required-field rule with nulls."""
    b = _build(spark, data_dir)
    path = scratch_path(spark, "audit_log_failures")
    append_table(quality.failure_log(quality.required_field_nulls(b.raw_tables()), b.as_of), path)
    return spark.read.parquet(path)


# Builds and maintained tables

def build_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records appended for each cleaned table of a build, with its row count."""
    b = _build(spark, data_dir)
    path = scratch_path(spark, "audit_log")
    append_table(audit_records(spark, b, path), path)
    return spark.read.parquet(path)


def customer_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 customer history advanced by one snapshot against the stored history."""
    b = _build(spark, data_dir)
    state = snapshot_history(
        spark, scratch_path(spark, "customer_history"), b.customers, b.as_of, seed=b.raw.snapshots()
    )
    return state.select(
        "customer_id", "loyalty_tier", "is_active", "acquisition_channel", "region", "city",
        "state", "valid_from", "valid_to",
    )


def daily_customer_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full daily build; returns the written customer profile."""
    out = scratch_path(spark, "daily_build")
    daily_build(spark, data_dir, out)
    return spark.read.parquet(f"{out}/fct_customer_value")


def synthetic_raw_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic raw feeds the size of the given ones, generated from row numbers; returns their row counts."""
    from clientele.sources.generate import generate_like

    out = scratch_path(spark, "generated")
    return generate_like(spark, data_dir, out, scale=1.0)

