"""Digital engagement: session rollups, per-customer session summaries and identity.

Only events with a customer id (the empty string from a blank id included)
belong to sessions. Events without a session id form one group per customer,
which adds to abandon counts but not to the session count, so an abandon rate
can exceed 1.

Both rollups are partial aggregates: the shared household account that owns a
tenth of all events is reduced map-side before any shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF, Clock
from clientele.functions.columns import ntz, second_boundaries
from clientele.operators.aggregates import mode_of


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per (customer, session) with duration, counts, flags, modes and cart abandonment."""
    agg = (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "session_id")
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events_in_session"),
            F.sum("dwell_time_seconds").cast("bigint").alias("total_dwell_seconds"),
            F.count_if("is_product_view").alias("product_views"),
            F.count_if("is_add_to_cart").alias("add_to_cart_events"),
            F.count_if("is_purchase").alias("purchase_events"),
            F.count_if("is_search").alias("search_events"),
            F.count_if("is_checkout_start").alias("checkout_starts"),
            F.min("event_hour").alias("session_start_hour"),
            F.max(F.col("is_weekend").cast("int")).alias("_weekend"),
            mode_of("device_type").alias("device_type"),
            mode_of("channel").alias("channel"),
            mode_of("category").alias("top_category"),
            mode_of("time_of_day").alias("time_of_day"),
        )
    )
    return agg.select(
        "customer_id",
        "session_id",
        "session_start",
        "session_end",
        second_boundaries("session_start", "session_end").cast("bigint").alias(
            "session_duration_seconds"
        ),
        "events_in_session",
        "total_dwell_seconds",
        "product_views",
        "add_to_cart_events",
        "purchase_events",
        "search_events",
        "checkout_starts",
        "session_start_hour",
        (F.col("_weekend") == 1).alias("is_weekend_session"),
        ((F.col("add_to_cart_events") > 0) & (F.col("purchase_events") == 0)).alias(
            "is_cart_abandoned"
        ),
        "device_type",
        "channel",
        "top_category",
        "time_of_day",
    )


def session_summary(sessions: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer session counts, durations, cart abandonment and conversion, recency and preferences."""
    clock = Clock(as_of)
    since_30 = ntz(clock.today_start - timedelta(days=30))
    since_7 = ntz(clock.today_start - timedelta(days=7))
    sid = F.col("session_id")
    groups = F.count(F.lit(1))
    agg = sessions.groupBy("customer_id").agg(
        F.count(sid).alias("total_sessions"),
        F.count(F.when(F.col("session_start") >= since_30, sid)).alias("sessions_last_30d"),
        F.count(F.when(F.col("session_start") >= since_7, sid)).alias("sessions_last_7d"),
        groups.alias("_groups"),
        (F.sum("session_duration_seconds").cast("double") / groups).alias(
            "avg_session_duration_seconds"
        ),
        F.max("session_duration_seconds").alias("max_session_duration_seconds"),
        (F.sum("events_in_session").cast("double") / groups).alias("avg_events_per_session"),
        (F.sum("product_views").cast("double") / groups).alias("avg_product_views_per_session"),
        (F.sum("total_dwell_seconds").cast("double") / groups).alias("avg_dwell_seconds_per_session"),
        F.sum("product_views").cast("bigint").alias("total_product_views"),
        F.sum("search_events").cast("bigint").alias("total_searches"),
        F.sum("add_to_cart_events").cast("bigint").alias("total_add_to_cart"),
        F.count_if("is_cart_abandoned").alias("total_cart_abandons"),
        F.sum("purchase_events").cast("bigint").alias("total_purchases_from_sessions"),
        F.count_if("is_weekend_session").alias("_weekend_groups"),
        F.max("session_start").alias("last_session_date"),
        mode_of("device_type").alias("preferred_device"),
        mode_of("channel").alias("preferred_channel"),
        mode_of("time_of_day").alias("time_of_day_preference"),
        mode_of("top_category").alias("most_browsed_category"),
    )
    return agg.select(
        "customer_id",
        "total_sessions",
        "sessions_last_30d",
        "sessions_last_7d",
        "avg_session_duration_seconds",
        "max_session_duration_seconds",
        "avg_events_per_session",
        "avg_product_views_per_session",
        "avg_dwell_seconds_per_session",
        "total_product_views",
        "total_searches",
        "total_add_to_cart",
        "total_cart_abandons",
        "total_purchases_from_sessions",
        F.when(
            F.col("total_sessions") > 0, F.col("total_cart_abandons") / F.col("total_sessions")
        ).otherwise(0.0).alias("cart_abandon_rate"),
        F.when(
            F.col("total_add_to_cart") > 0,
            F.col("total_purchases_from_sessions") / F.col("total_add_to_cart"),
        ).otherwise(0.0).alias("cart_to_purchase_rate"),
        "preferred_device",
        "preferred_channel",
        "time_of_day_preference",
        "most_browsed_category",
        F.when(F.col("_weekend_groups") * 2 > F.col("_groups"), "weekend")
        .otherwise("weekday")
        .alias("weekday_preference"),
        "last_session_date",
        F.datediff(F.lit(clock.today), F.to_date("last_session_date")).alias(
            "days_since_last_session"
        ),
    )


def daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct resolved users per day.

    HyperLogLog++ sketches merge map-side, so each day costs a fixed amount of
    memory whatever its traffic; ``rsd`` 0.01 keeps daily counts well within 5%.
    """
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("resolved_user_id", rsd).alias("active_users"),
    )
