"""Cleaning: one row per normalised key, typed, trimmed and enriched.

Every cleaner first keeps the newest delivery of each key (trimmed and
lower-cased), and only then drops rows whose required raw fields are null. So
an invalid newest delivery removes the entity even when an older delivery was
valid; that is intended, as the newest delivery is the source of truth.

Deduplication is ``row_number() == 1`` over the key ordered by load time. Spark
plans that as a ``WindowGroupLimit`` before and after the shuffle, so a key
delivered millions of times is cut to one row per map task before it moves.
Rows with a null key are filtered before the window: they would be dropped by
validation anyway, and keeping them would make one task hold all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import (
    clean_id,
    date_lit,
    day_of_week_sun0,
    hour_boundaries,
    lower_trim,
    title_case,
    upper_trim,
)


def zero_money() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def delivery_order(df: DataFrame, order_col: str = "_loaded_at") -> list[Column]:
    """Newest delivery first; ties broken deterministically.

    Deliveries loaded at the same instant are ordered by source file (latest
    first), then by every remaining column in declared order, ascending with
    nulls last, so a complete copy is preferred over one missing a field, and
    reruns and retried tasks keep the same row.
    """
    rest = [c for c in df.columns if c not in (order_col, "_source_file")]
    return [
        F.col(order_col).desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def only_columns(raw: DataFrame, used: Sequence[str]) -> DataFrame:
    """The feed with every column but ``used`` and the load columns null, so that a scan leaves them out.

    The cleaners order equal deliveries by all columns and so read all of them.
    A job that needs few cleaned columns passes its feed through here first;
    cleaned columns that come from others are then null or hold their defaults.
    """
    kept = {*used, "_source_file", "_loaded_at"}
    return raw.select(
        *[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema]
    )


def dedup_latest(df: DataFrame, key: str, order_col: str = "_loaded_at") -> DataFrame:
    """Keep the newest row per cleaned ``key``; rows with a null key are dropped."""
    w = Window.partitionBy("_key").orderBy(*delivery_order(df, order_col))
    return (
        df.withColumn("_key", clean_id(key))
        .where(F.col("_key").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_delivery(raw_events: DataFrame, key: str = "event_id") -> DataFrame:
    """Newest delivery per cleaned key, before any validation, with delivery counts.

    Rows with a null key form one group. Only the kept row's load time and the
    count are needed, so this is a plain aggregate with map-side combining:
    a hot key never lands whole in one task.
    """
    return raw_events.groupBy(clean_id(key).alias(key)).agg(
        F.max("_loaded_at").alias("_loaded_at"), F.count(F.lit(1)).alias("deliveries")
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age < 25, "Gen Z (18-24)")
        .when(age < 35, "Millennial (25-34)")
        .when(age < 45, "Xennial (35-44)")
        .when(age < 55, "Gen X (45-54)")
        .otherwise("Boomer+ (55+)")
    )


def tenure_band(days: Column) -> Column:
    return (
        F.when(days <= 30, "new")
        .when(days <= 180, "developing")
        .when(days <= 365, "established")
        .otherwise("loyal")
    )


def loyalty_tier_rank(tier: Column) -> Column:
    return (
        F.when(tier == "platinum", 4).when(tier == "gold", 3).when(tier == "silver", 2).otherwise(1)
    ).cast("int")


def clean_customers(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with standardised labels, age and tenure bands and tier rank.

    Required: customer id and e-mail. A null birth date gives the oldest band
    and a null signup date the ``loyal`` band; labels outside the accepted
    lists pass through cleaned.
    """
    today = date_lit(as_of.date())
    d = dedup_latest(raw, "customer_id").where(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull()
    )
    tier = lower_trim("loyalty_tier")
    age = (F.year(today) - F.year("date_of_birth")).cast("int")
    tenure = F.datediff(today, F.col("signup_date")).cast("int")
    return d.select(
        F.col("_key").alias("customer_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        lower_trim("email").alias("email"),
        F.trim("phone").alias("phone"),
        F.col("date_of_birth"),
        lower_trim("gender").alias("gender"),
        F.col("signup_date"),
        lower_trim("acquisition_channel").alias("acquisition_channel"),
        upper_trim("region").alias("region"),
        title_case("city").alias("city"),
        upper_trim("state").alias("state"),
        F.trim("postal_code").alias("postal_code"),
        upper_trim("country").alias("country"),
        tier.alias("loyalty_tier"),
        loyalty_tier_rank(tier).alias("loyalty_tier_rank"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        age.alias("age_years"),
        age_band(age).alias("age_band"),
        tenure.alias("tenure_days"),
        tenure_band(tenure).alias("tenure_band"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per order: net revenue, status flags and order timing.

    Null amounts count as 0. Orders with an unknown status or customer are kept.
    """
    d = dedup_latest(raw, "order_id").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    status = lower_trim("order_status")
    total = F.coalesce(F.col("total_amount"), zero_money())
    discount = F.coalesce(F.col("discount_amount"), zero_money())
    return d.select(
        F.col("_key").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        F.col("order_date"),
        status.alias("order_status"),
        total.alias("total_amount"),
        discount.alias("discount_amount"),
        F.coalesce(F.col("tax_amount"), zero_money()).alias("tax_amount"),
        F.coalesce(F.col("shipping_amount"), zero_money()).alias("shipping_amount"),
        (total - discount).alias("net_revenue"),
        (discount > 0).alias("is_discounted"),
        F.col("promo_code").isNotNull().alias("has_promo"),
        F.trim("promo_code").alias("promo_code"),
        F.coalesce(status.isin("cancelled", "returned"), F.lit(False)).alias(
            "is_cancelled_or_returned"
        ),
        F.coalesce(status == "returned", F.lit(False)).alias("is_returned"),
        F.to_date("order_date").alias("order_date_day"),
        day_of_week_sun0("order_date").alias("order_day_of_week"),
        F.hour("order_date").alias("order_hour"),
        F.date_format("order_date", "MMM").alias("order_month"),
        F.year("order_date").alias("order_year"),
        lower_trim("channel").alias("channel"),
        lower_trim("payment_method").alias("payment_method"),
        title_case("shipping_address_city").alias("shipping_city"),
        upper_trim("shipping_address_state").alias("shipping_state"),
        upper_trim("shipping_address_country").alias("shipping_country"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per order line with gross and net line totals and discount and bulk flags.

    Lines whose order is missing are kept; numbers default to 0.
    """
    d = dedup_latest(raw, "order_item_id").where(
        F.col("order_item_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(10,2)"))
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)"))
    line_total = F.coalesce(F.col("line_total"), zero_money())
    return d.select(
        F.col("_key").alias("order_item_id"),
        clean_id("order_id").alias("order_id"),
        clean_id("product_id").alias("product_id"),
        lower_trim("category").alias("category"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        discount.alias("discount_amount"),
        line_total.alias("line_total"),
        (price * qty).alias("gross_line_total"),
        (line_total - discount).alias("net_line_total"),
        (discount > 0).alias("is_discounted"),
        (qty > 3).alias("is_bulk_purchase"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def price_band_rank(band: Column) -> Column:
    return (
        F.when(band == "luxury", 4).when(band == "premium", 3).when(band == "mid", 2).otherwise(1)
    ).cast("int")


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product with margin, margin percent and price band rank."""
    d = dedup_latest(raw, "product_id").where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
    )
    base = F.coalesce(F.col("base_price"), F.lit(0).cast("decimal(10,2)"))
    cost = F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)"))
    margin = base - cost
    band = lower_trim("price_band")
    margin_pct = F.when(
        base > 0, F.round(margin * F.lit(100) / base, 2).cast("double")
    ).otherwise(F.lit(0.0))
    return d.select(
        F.col("_key").alias("product_id"),
        title_case("product_name").alias("product_name"),
        lower_trim("category").alias("category"),
        lower_trim("subcategory").alias("subcategory"),
        title_case("brand").alias("brand"),
        base.alias("base_price"),
        cost.alias("cost_price"),
        margin.alias("gross_margin"),
        margin_pct.alias("margin_pct"),
        band.alias("price_band"),
        price_band_rank(band).alias("price_band_rank"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.col("created_at"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One row per payment attempt with status, night, high-value and international flags."""
    d = dedup_latest(raw, "transaction_id").where(
        F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    status = lower_trim("payment_status")
    amount = F.coalesce(F.col("amount"), zero_money())
    hour = F.hour("transaction_date")
    return d.select(
        F.col("_key").alias("transaction_id"),
        clean_id("order_id").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        F.col("transaction_date"),
        F.to_date("transaction_date").alias("transaction_date_day"),
        hour.alias("transaction_hour"),
        day_of_week_sun0("transaction_date").alias("transaction_day_of_week"),
        amount.alias("amount"),
        upper_trim("currency").alias("currency"),
        lower_trim("payment_method").alias("payment_method"),
        F.trim("card_bin").alias("card_bin"),
        status.alias("payment_status"),
        F.trim("failure_reason").alias("failure_reason"),
        F.coalesce(status == "failed", F.lit(False)).alias("is_failed"),
        F.coalesce(status == "chargeback", F.lit(False)).alias("is_chargeback"),
        F.coalesce(status == "refunded", F.lit(False)).alias("is_refunded"),
        F.coalesce(status == "authorized", F.lit(False)).alias("is_authorized"),
        F.coalesce(hour.between(0, 5), F.lit(False)).alias("is_night_transaction"),
        (amount > 300).alias("is_high_value"),
        clean_id("device_id").alias("device_id"),
        lower_trim("device_type").alias("device_type"),
        F.trim("ip_address").alias("ip_address"),
        upper_trim("geo_country").alias("geo_country"),
        title_case("geo_city").alias("geo_city"),
        lower_trim("geo_city").alias("geo_city_key"),
        lower_trim("merchant_category").alias("merchant_category"),
        F.coalesce(F.col("is_international"), F.lit(False)).alias("is_international"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def time_of_day(hour: Column) -> Column:
    return (
        F.when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 22), "evening")
        .otherwise("night")
    )


def resolve_identity(customer_id: Column, anonymous_id: Column) -> tuple[Column, Column]:
    """Row-local identity: the customer id when not blank, else the anonymous id.

    ``identity_type`` is ``authenticated`` whenever the raw customer id is not
    null, blank included, so a blank id is authenticated yet resolves to the
    anonymous id. Nothing is stitched across events.
    """
    cid = clean_id(customer_id)
    resolved = F.coalesce(F.nullif(cid, F.lit("")), clean_id(anonymous_id))
    kind = F.when(customer_id.isNotNull(), "authenticated").otherwise("anonymous")
    return resolved, kind


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per clickstream event with calendar parts, time of day and event-type flags.

    Repeated deliveries collapse to one event. A blank customer id becomes the
    empty string, not null.
    """
    d = dedup_latest(raw, "event_id").where(
        F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    etype = lower_trim("event_type")
    hour = F.hour("event_timestamp")
    dow = day_of_week_sun0("event_timestamp")
    resolved, kind = resolve_identity(F.col("customer_id"), F.col("anonymous_id"))
    return d.select(
        F.col("_key").alias("event_id"),
        clean_id("session_id").alias("session_id"),
        clean_id("customer_id").alias("customer_id"),
        clean_id("anonymous_id").alias("anonymous_id"),
        resolved.alias("resolved_user_id"),
        kind.alias("identity_type"),
        etype.alias("event_type"),
        F.col("event_timestamp"),
        F.to_date("event_timestamp").alias("event_date"),
        hour.alias("event_hour"),
        dow.alias("event_day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        time_of_day(hour).alias("time_of_day"),
        F.date_format("event_timestamp", "MMM").alias("event_month"),
        F.coalesce(F.col("dwell_time_seconds"), F.lit(0)).alias("dwell_time_seconds"),
        F.trim("page_url").alias("page_url"),
        clean_id("product_id").alias("product_id"),
        lower_trim("category").alias("category"),
        lower_trim("search_term").alias("search_term"),
        lower_trim("device_type").alias("device_type"),
        lower_trim("channel").alias("channel"),
        F.trim("referrer").alias("referrer"),
        F.coalesce(etype == "product_view", F.lit(False)).alias("is_product_view"),
        F.coalesce(etype == "add_to_cart", F.lit(False)).alias("is_add_to_cart"),
        F.coalesce(etype == "purchase", F.lit(False)).alias("is_purchase"),
        F.coalesce(etype == "search", F.lit(False)).alias("is_search"),
        F.coalesce(etype == "checkout_start", F.lit(False)).alias("is_checkout_start"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )


def engagement_level() -> Column:
    return (
        F.when(F.col("converted_at").isNotNull(), "converted")
        .when(F.col("clicked_at").isNotNull(), "clicked")
        .when(F.col("opened_at").isNotNull(), "opened")
        .when(F.col("unsubscribed_at").isNotNull(), "unsubscribed")
        .otherwise("sent_only")
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """One row per campaign response with response flags, hours to each step and engagement level.

    Hours count hour boundaries crossed from the send, so they are negative for
    responses stamped before the send by a skewed clock.
    """
    d = dedup_latest(raw, "campaign_response_id").where(
        F.col("campaign_response_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("sent_at").isNotNull()
    )
    return d.select(
        F.col("_key").alias("campaign_response_id"),
        clean_id("customer_id").alias("customer_id"),
        clean_id("campaign_id").alias("campaign_id"),
        F.trim("campaign_name").alias("campaign_name"),
        lower_trim("campaign_type").alias("campaign_type"),
        F.col("sent_at"),
        F.col("opened_at"),
        F.col("clicked_at"),
        F.col("converted_at"),
        F.col("unsubscribed_at"),
        F.col("opened_at").isNotNull().alias("is_opened"),
        F.col("clicked_at").isNotNull().alias("is_clicked"),
        F.col("converted_at").isNotNull().alias("is_converted"),
        F.col("unsubscribed_at").isNotNull().alias("is_unsubscribed"),
        hour_boundaries("sent_at", "opened_at").cast("bigint").alias("hours_to_open"),
        hour_boundaries("sent_at", "clicked_at").cast("bigint").alias("hours_to_click"),
        hour_boundaries("sent_at", "converted_at").cast("bigint").alias("hours_to_convert"),
        engagement_level().alias("engagement_level"),
        F.to_date("sent_at").alias("sent_date"),
        F.date_format("sent_at", "MMM").alias("sent_month"),
        F.year("sent_at").alias("sent_year"),
        F.coalesce(F.col("conversion_amount"), zero_money()).alias("conversion_amount"),
        F.col("_source_file"),
        F.col("_loaded_at"),
    )
