"""Payment behaviour and fraud signals per customer.

Payment periods start at ``as_of`` minus N days exactly (not at midnight) and
have no upper bound, so payments stamped after ``as_of`` still count.

Distinct counts first group by key and value with map-side combining, so a shared
device used by a third of all customers is spread over many tasks instead of one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import as_money, epoch_seconds, ntz
from clientele.operators.aggregates import mode_of

#: Thresholds of the seven fraud flags; every comparison is strict.
FRAUD_THRESHOLDS = {
    "failed_txn_rate": 0.3,
    "chargeback_count": 0,
    "max_customers_per_device": 5,
    "unique_cards_30d": 3,
    "unique_countries_7d": 2,
    "rapid_repeat_txn_count": 2,
    "night_activity_ratio": 0.7,
}

FLAG_COLUMNS = [
    "high_failure_rate_flag",
    "has_chargeback_flag",
    "high_risk_device_flag",
    "multiple_cards_flag",
    "geo_velocity_flag",
    "rapid_txn_flag",
    "high_night_activity_flag",
]

RAPID_REPEAT_SECONDS = 60


def _since(as_of: datetime, days: int) -> Column:
    return ntz(as_of - timedelta(days=days))


#: Distinct counts of a customer's recent payments: name, counted column and days.
RECENT_DISTINCT = (
    ("unique_cards_30d", "card_bin", 30),
    ("unique_devices_30d", "device_id", 30),
    ("unique_countries_30d", "geo_country", 30),
    ("unique_countries_7d", "geo_country", 7),
    ("unique_cities_7d", "geo_city_key", 7),
)


def recent_distinct_counts(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact distinct counts of ``RECENT_DISTINCT`` for customers with payments in the last 30 days.

    Only recent payments are looked at. Their values are stacked as (column,
    value), each kept once per customer with its latest payment, and then counted.
    """
    columns = sorted({column for _, column, _ in RECENT_DISTINCT})
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in columns)))
    recent = txns.where(F.col("transaction_date") >= _since(as_of, 30)).select("customer_id", "transaction_date", cells.alias("_cell"))
    values = recent.where("_cell.value IS NOT NULL").groupBy("customer_id", "_cell.kind", "_cell.value")
    latest = values.agg(F.max("transaction_date").alias("_latest"))
    return latest.groupBy("customer_id").agg(
        *(
            F.count_if((F.col("kind") == column) & (F.col("_latest") >= _since(as_of, days))).alias(name)
            for name, column, days in RECENT_DISTINCT
        )
    )


def payment_summary(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer volumes, failure, chargeback and refund rates, night share,
    30-day distinct cards, devices and countries, and the preferred method.
    """
    in30 = F.coalesce(F.col("transaction_date") >= _since(as_of, 30), F.lit(False))
    total = F.count(F.lit(1))
    agg = txns.groupBy("customer_id").agg(
        total.alias("total_transactions"),
        as_money(F.sum("amount")).alias("total_txn_amount"),
        (F.sum("amount").cast("double") / total).alias("avg_txn_amount"),
        F.max("amount").alias("max_txn_amount"),
        F.count_if("is_failed").alias("failed_txn_count"),
        F.count_if("is_chargeback").alias("chargeback_count"),
        F.count_if("is_refunded").alias("refund_count"),
        F.count_if("is_authorized").alias("authorized_txn_count"),
        F.count_if("is_high_value").alias("high_value_txn_count"),
        F.count_if("is_night_transaction").alias("night_txn_count"),
        F.count_if("is_international").alias("international_txn_count"),
        F.count_if(F.col("is_failed") & in30).alias("failed_txn_count_30d"),
        F.max("transaction_date").alias("last_transaction_date"),
        mode_of("payment_method").alias("preferred_payment_method"),
    )
    n = F.col("total_transactions").cast("double")
    distinct = [name for name, _, _ in RECENT_DISTINCT]
    return agg.join(recent_distinct_counts(txns, as_of), "customer_id", "left").select(
        *agg.columns,
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in distinct),
        (F.col("failed_txn_count") / n).alias("failed_txn_rate"),
        (F.col("chargeback_count") / n).alias("chargeback_rate"),
        (F.col("refund_count") / n).alias("refund_rate"),
        (F.col("night_txn_count") / n).alias("night_activity_ratio"),
    )


def customer_devices(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every (customer, device) pair ever seen, with the pair's payments in the last 30 days."""
    in30 = F.coalesce(F.col("transaction_date") >= _since(as_of, 30), F.lit(False))
    return (
        txns.where(F.col("device_id").isNotNull())
        .groupBy("customer_id", "device_id")
        .agg(F.count_if(in30).alias("txns_30d"))
    )


def device_sharing_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per device over 30 days: distinct customers and payments, from :func:`customer_devices`.

    Pairs are already one row per (customer, device), so the distinct count is
    a plain count; a device shared by a third of all customers is combined
    map-side like any other key.
    """
    return (
        pairs.where(F.col("txns_30d") > 0)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("customers_per_device"),
            F.sum("txns_30d").cast("bigint").alias("txns_per_device"),
        )
    )


def device_sharing(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per device over 30 days: distinct customers and payments."""
    return device_sharing_from_pairs(customer_devices(txns, as_of))


def rapid_repeat_counts(txns: DataFrame, gap_seconds: int = RAPID_REPEAT_SECONDS) -> DataFrame:
    """Per customer, payments fewer than ``gap_seconds`` second boundaries after the previous one.

    Exact and skew-proof without a per-customer sort of all payments: times are
    bucketed into whole ``gap_seconds`` slots. Two consecutive payments in the
    same slot are always under the gap, so a slot with n payments adds n - 1.
    Only the first payment of a slot needs its predecessor, which is the latest
    payment of the customer's previous non-empty slot. Slot statistics are a
    partial aggregate, and the remaining window runs over at most one row per
    active slot of a customer, not one row per payment. Payments without a time
    count nothing, but their customers get a row.
    """
    secs = epoch_seconds("transaction_date")
    slots = (
        txns.select("customer_id", secs.alias("_s"))
        .groupBy("customer_id", F.floor(F.col("_s") / gap_seconds).alias("_slot"))
        .agg(F.count("_s").alias("_n"), F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    )
    w = Window.partitionBy("customer_id").orderBy("_slot")
    prev_last = F.lag("_last").over(w)
    return (
        slots.select(
            "customer_id",
            F.greatest(F.col("_n") - 1, F.lit(0)).alias("_inside"),
            F.when((F.col("_first") - prev_last) < gap_seconds, 1).otherwise(0).alias("_edge"),
        )
        .groupBy("customer_id")
        .agg((F.sum("_inside") + F.sum("_edge")).cast("bigint").alias("rapid_repeat_txn_count"))
    )


def rapid_repeats(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rapid repeat payments within the 30 days before ``as_of``."""
    return rapid_repeat_counts(txns.where(F.col("transaction_date") >= _since(as_of, 30)))


def geo_velocity(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct payment countries and cities (case ignored) per customer in the last seven days."""
    return (
        txns.where(F.col("transaction_date") >= _since(as_of, 7))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("geo_country").alias("unique_countries_7d"),
            F.count_distinct("geo_city_key").alias("unique_cities_7d"),
        )
    )


def max_device_sharing(pairs: DataFrame, sharing: DataFrame) -> DataFrame:
    """Per customer, the highest 30-day sharing count over every device they ever used.

    Devices used only before the 30 days still count: the customer inherits the
    device's current sharing level.
    """
    return (
        pairs.join(sharing.select("device_id", "customers_per_device"), "device_id")
        .groupBy("customer_id")
        .agg(F.max("customers_per_device").alias("max_customers_per_device"))
    )


def fraud_signals(txns: DataFrame, summary: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven strict fraud flags per customer of ``summary`` and the measures behind them.

    ``summary`` is :func:`payment_summary`, which already carries the 7-day
    country and city counts; device sharing comes from one (customer, device)
    aggregate reused for both the per-device and the per-customer side.
    """
    t = FRAUD_THRESHOLDS
    pairs = customer_devices(txns, as_of)
    sharing = device_sharing_from_pairs(pairs)
    joined = (
        summary.select(
            "customer_id",
            "failed_txn_rate",
            "chargeback_count",
            "unique_cards_30d",
            "night_activity_ratio",
            "unique_countries_7d",
            "unique_cities_7d",
        )
        .join(max_device_sharing(pairs, sharing), "customer_id", "left")
        .join(rapid_repeats(txns, as_of), "customer_id", "left")
    )
    dev = F.coalesce(F.col("max_customers_per_device"), F.lit(1)).cast("bigint")
    rapid = F.coalesce(F.col("rapid_repeat_txn_count"), F.lit(0)).cast("bigint")
    countries = F.coalesce(F.col("unique_countries_7d"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        dev.alias("max_customers_per_device"),
        rapid.alias("rapid_repeat_txn_count"),
        countries.alias("unique_countries_7d"),
        F.coalesce(F.col("unique_cities_7d"), F.lit(0)).cast("bigint").alias("unique_cities_7d"),
        "failed_txn_rate",
        "chargeback_count",
        "unique_cards_30d",
        "night_activity_ratio",
        (F.col("failed_txn_rate") > t["failed_txn_rate"]).alias("high_failure_rate_flag"),
        (F.col("chargeback_count") > t["chargeback_count"]).alias("has_chargeback_flag"),
        (dev > t["max_customers_per_device"]).alias("high_risk_device_flag"),
        (F.col("unique_cards_30d") > t["unique_cards_30d"]).alias("multiple_cards_flag"),
        (countries > t["unique_countries_7d"]).alias("geo_velocity_flag"),
        (rapid > t["rapid_repeat_txn_count"]).alias("rapid_txn_flag"),
        (F.col("night_activity_ratio") > t["night_activity_ratio"]).alias("high_night_activity_flag"),
    )


def risk_tier(count: Column) -> Column:
    return (
        F.when(count >= 4, "HIGH").when(count >= 2, "MEDIUM").when(count >= 1, "LOW").otherwise("NORMAL")
    )


def fraud_risk_tier(signals: DataFrame) -> DataFrame:
    """Number of flags set (0 to 7) and the risk tier it maps to."""
    count = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in FLAG_COLUMNS)
    return signals.select("*", count.cast("int").alias("fraud_signal_count")).withColumn(
        "risk_tier", risk_tier(F.col("fraud_signal_count"))
    )
