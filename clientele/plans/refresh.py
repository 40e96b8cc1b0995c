"""Keeping stored customer tables up to date with each load, for the customers that it concerns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir, scratch_path
from clientele.functions.columns import clean_id, ntz
from clientele.operators import activity, changes
from clientele.plans.build import SUMMARY_READS, CustomerBuild
from clientele.sources.buckets import BucketedTable
from clientele.sources.raw import RAW_KEYS

#: Cleaned feeds that several summaries read.
SHARED_FEEDS = frozenset({"stg_orders", "stg_order_items", "stg_transactions", "stg_events"})

#: Feeds behind the daily totals.
ACTIVITY_FEEDS = ("raw_orders", "raw_transactions", "raw_clickstream")


class TouchedBuild(CustomerBuild):
    """A build that reads only the records of the customers in ``touched``.

    Their rows equal those of a full build. Other customers may appear with a
    part of their records, so select the touched ones from every table that
    isn't made from the customer dimension.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, touched: DataFrame, as_of: datetime | None = None, devices: bool = True):
        super().__init__(
            spark, raw_dir, as_of, stage_dir=scratch_path(spark, "touched"), stage=SHARED_FEEDS, reads=SUMMARY_READS
        )
        self.touched = touched
        self.devices = devices

    def feed(self, name: str) -> DataFrame:
        raw, key = super().feed(name), RAW_KEYS[name]
        if name == "raw_order_items":
            return changes.records_naming(raw, key, order_id=self.orders.select("order_id"))
        if name == "raw_transactions" and self.devices:
            # How many customers share a device depends on all of its payments.
            own = changes.records_naming(raw, key, customer_id=self.touched)
            used = own.select(clean_id("device_id").alias("device_id")).distinct()
            return changes.records_naming(raw, key, customer_id=self.touched, device_id=used)
        if name in changes.CUSTOMER_FEEDS:
            return changes.records_naming(raw, key, customer_id=self.touched)
        return raw


def customer_features(build: CustomerBuild) -> DataFrame:
    """One row per customer of the build with the features that models and campaigns share.

    Missing numbers are 0, except the tenure; missing labels stay null.
    """
    cities = build.payment_summary.select("customer_id", "unique_cities_7d")
    return build.profile.join(cities, "customer_id", "left").select(
        "customer_id",
        "loyalty_tier_rank",
        "acquisition_channel",
        ntz(build.as_of).alias("feature_created_at"),
        "tenure_days",
        "revenue_last_90d",
        F.col("overall_discount_item_ratio").cast("double").alias("overall_discount_item_ratio"),
        F.col("email_open_rate").cast("double").alias("email_open_rate"),
        "total_campaigns_received",
        "avg_session_duration_seconds",
        "avg_product_views_per_session",
        "total_searches",
        "fraud_signal_count",
        "failed_txn_count_30d",
        "international_txn_count",
        F.coalesce("unique_cities_7d", F.lit(0)).cast("bigint").alias("unique_cities_7d"),
        "top_category_1",
        "preferred_channel",
        "time_of_day_preference",
    )


def refresh_customer_features(
    spark: SparkSession, raw_dir: str, table: BucketedTable, as_of: datetime | None = None
) -> DataFrame:
    """Compute the features of all customers anew that were touched since the table's last refresh.

    Stored rows of other customers stay, also of those who no longer are in the
    customer dimension, with null in columns that the table didn't have. A table
    without a version gets all customers. A run without new deliveries changes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = table.read()
    since = None if stored is None else stored.agg(F.max("feature_created_at")).first()[0]
    if since is None:
        return table.upsert(customer_features(CustomerBuild(spark, raw_dir, as_of, reads=SUMMARY_READS)))
    touched = changes.touched_customers(CustomerBuild(spark, raw_dir).raw, since).checkpoint()
    return table.upsert(customer_features(TouchedBuild(spark, raw_dir, touched, as_of)))


def update_daily_activity(spark: SparkSession, raw_dir: str, table: BucketedTable) -> DataFrame:
    """Bring the stored daily totals up to date with everything loaded since the last update.

    All days of the touched customers are replaced, so a late or redelivered
    record moves between days, customers and sessions as in a full rebuild.
    ``loaded_until`` is the newest load time that a row has seen. Applying a
    load twice changes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = table.read()
    since = None if stored is None else stored.agg(F.max("loaded_until")).first()[0]
    build = CustomerBuild(spark, raw_dir, reads=SUMMARY_READS)
    newest = max(filter(None, (build.raw.table(name).agg(F.max("_loaded_at")).first()[0] for name in ACTIVITY_FEEDS)), default=None)
    touched = None
    if since is not None:
        touched = changes.touched_customers(build.raw, since, ACTIVITY_FEEDS, lines=False).checkpoint()
        build = TouchedBuild(spark, raw_dir, touched, devices=False)
    days = activity.daily_activity(build.orders, build.transactions, build.sessions)
    days = days.withColumn("loaded_until", ntz(newest) if newest else F.lit(None).cast("timestamp_ntz"))
    if touched is None:
        days = days.checkpoint()
        return table.replace(days.select("customer_id"), days)
    return table.replace(touched, days.join(touched, "customer_id", "left_semi"))
