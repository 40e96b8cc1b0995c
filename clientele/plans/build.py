"""The customer build as one lazy graph of DataFrames.

:class:`CustomerBuild` names every intermediate once; each is computed on
first use and shared by everything downstream, so Catalyst sees one plan per
output instead of re-derived copies. :func:`daily_build` runs the whole graph,
writes the marts and feature tables, advances the customer history and
appends audit records.

Plan notes for large inputs:

* cleaning shuffles each feed once by its key (with a pre-shuffle top-1);
* every customer summary is a partial aggregate, so hot customers are
  combined map-side;
* the profile joins customer-grain tables only;
* in :func:`daily_build` the profile and the cleaned feeds that several
  outputs read are written once to the output folder and read back, which cuts
  lineage and lets a lost executor recompute from stored files instead of from
  the raw feeds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import Clock, clock_for
from clientele.functions.columns import clean_id
from clientele.operators import (
    affinity,
    campaigns,
    cleaning,
    features,
    joins,
    marts,
    metrics,
    orders,
    payments,
    quality,
    rules,
    sessions,
)
from clientele.sources import segments
from clientele.sources.raw import RAW_TABLES, RawTables


#: Raw columns behind the customer summaries, the profile and the feature tables. Feeds not listed are read whole.
SUMMARY_READS: dict[str, tuple[str, ...]] = {
    "raw_orders": (
        "order_id", "customer_id", "order_date", "order_status", "total_amount", "discount_amount",
        "payment_method", "channel", "promo_code",
    ),
    "raw_transactions": (
        "transaction_id", "customer_id", "transaction_date", "amount", "payment_method", "card_bin",
        "payment_status", "device_id", "geo_country", "geo_city", "is_international",
    ),
    "raw_clickstream": (
        "event_id", "session_id", "customer_id", "event_timestamp", "event_type", "category",
        "device_type", "channel", "dwell_time_seconds",
    ),
    "raw_campaigns": (
        "campaign_response_id", "customer_id", "campaign_type", "sent_at", "opened_at", "clicked_at",
        "converted_at", "unsubscribed_at", "conversion_amount",
    ),
}

#: Tables of a daily build that later ones and the quality report read from storage, by attribute.
WRITTEN_FIRST: dict[str, str] = {
    "dimension": "dim_customers",
    "order_facts": "fct_orders",
    "payment_facts": "fct_transactions",
    "campaign_facts": "fct_campaigns",
    "profile": "fct_customer_value",
}


class CustomerBuild:
    """Every table of a build, derived lazily from the raw feeds under ``raw_dir``.

    ``reads`` names, per feed, the only raw columns to read, for jobs that need
    few of the cleaned columns (see :func:`cleaning.only_columns`).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of: datetime | None = None,
        stage_dir: str | None = None,
        stage: frozenset[str] | None = None,
        reads: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.clock: Clock = clock_for(spark, as_of)
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.stage = stage
        self.reads = reads or {}

    def feed(self, name: str) -> DataFrame:
        raw = self.raw.table(name)
        return cleaning.only_columns(raw, self.reads[name]) if name in self.reads else raw

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """With a staging folder, write ``df`` there once and read it back.

        Used for tables that several outputs read: the cleaned feeds and the
        profile. Each is then computed (and shuffled) once, later plans start
        from a pruned Parquet scan, and a lost executor recomputes from the
        staged files rather than from the raw feeds.
        """
        if self.stage_dir is None or (self.stage is not None and name not in self.stage):
            return df
        path = f"{self.stage_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def as_of(self) -> datetime:
        return self.clock.as_of

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw.table(name) for name in RAW_TABLES}

    # Cleaned views
    @cached_property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers", cleaning.clean_customers(self.feed("raw_customers"), self.as_of))

    @cached_property
    def orders(self) -> DataFrame:
        return self.staged("stg_orders", cleaning.clean_orders(self.feed("raw_orders")))

    @cached_property
    def order_items(self) -> DataFrame:
        return self.staged("stg_order_items", cleaning.clean_order_items(self.feed("raw_order_items")))

    @cached_property
    def products(self) -> DataFrame:
        return self.staged("stg_products", cleaning.clean_products(self.feed("raw_products")))

    @cached_property
    def transactions(self) -> DataFrame:
        return self.staged("stg_transactions", cleaning.clean_transactions(self.feed("raw_transactions")))

    @cached_property
    def events(self) -> DataFrame:
        return self.staged("stg_events", cleaning.clean_events(self.feed("raw_clickstream")))

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.staged("stg_campaigns", cleaning.clean_campaigns(self.feed("raw_campaigns")))

    def cleaned(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "orders": self.orders,
            "order_items": self.order_items,
            "products": self.products,
            "transactions": self.transactions,
            "events": self.events,
            "campaigns": self.campaigns,
        }

    def heavy_customers(self, feed: str) -> DataFrame:
        """Customers with a large share of a feed's rows; reads one column of it."""
        return joins.heavy_keys(self.raw.table(feed).select(clean_id("customer_id").alias("customer_id")), "customer_id")

    # Dimension and facts
    @cached_property
    def dimension(self) -> DataFrame:
        return marts.customer_dimension(self.customers)

    @cached_property
    def order_facts(self) -> DataFrame:
        return marts.order_facts(self.orders, self.dimension, self.heavy_customers("raw_orders"))

    @cached_property
    def payment_facts(self) -> DataFrame:
        return marts.payment_facts(self.transactions, self.dimension, self.heavy_customers("raw_transactions"))

    @cached_property
    def campaign_facts(self) -> DataFrame:
        return marts.campaign_facts(self.campaigns, self.dimension, self.heavy_customers("raw_campaigns"))

    # Purchases and affinity
    @cached_property
    def category_purchases(self) -> DataFrame:
        return orders.category_purchases(self.orders, self.order_items)

    @cached_property
    def order_summary(self) -> DataFrame:
        """Order summary with purchased-category counts (for the order summary job)."""
        return orders.order_summary_with_categories(
            self.orders, self.order_items, self.category_purchases, self.as_of
        )

    @cached_property
    def order_measures(self) -> DataFrame:
        """Order summary without the category count, which the profile takes from affinity."""
        return self.staged("int_customer_orders", orders.order_summary(self.orders, self.order_items, self.as_of))

    @cached_property
    def category_browsing(self) -> DataFrame:
        return affinity.category_browsing(self.events)

    @cached_property
    def category_affinity(self) -> DataFrame:
        return self.staged("category_affinity", affinity.category_affinity(self.category_purchases, self.category_browsing))

    @cached_property
    def top_categories(self) -> DataFrame:
        return affinity.top_categories(self.category_affinity)

    @cached_property
    def category_diversity(self) -> DataFrame:
        return affinity.category_diversity(self.category_affinity)

    @cached_property
    def product_affinity(self) -> DataFrame:
        """Best categories and diversity of every buyer."""
        return self.top_categories.join(self.category_diversity, "customer_id")

    # Payments and fraud
    @cached_property
    def payment_summary(self) -> DataFrame:
        return self.staged("int_customer_transactions", payments.payment_summary(self.transactions, self.as_of))

    @cached_property
    def fraud_signals(self) -> DataFrame:
        return payments.fraud_signals(self.transactions, self.payment_summary, self.as_of)

    @cached_property
    def fraud_risk(self) -> DataFrame:
        return self.staged("int_customer_fraud_signals", payments.fraud_risk_tier(self.fraud_signals))

    # Sessions and campaigns
    @cached_property
    def sessions(self) -> DataFrame:
        return sessions.session_rollup(self.events)

    @cached_property
    def session_summary(self) -> DataFrame:
        return self.staged("int_session_features", sessions.session_summary(self.sessions, self.as_of))

    @cached_property
    def campaign_summary(self) -> DataFrame:
        return campaigns.campaign_summary(self.campaigns)

    # Profile, features, metrics
    @cached_property
    def profile(self) -> DataFrame:
        return self.staged("fct_customer_value", marts.customer_profile(
            self.dimension,
            self.order_measures,
            self.session_summary,
            self.top_categories,
            self.category_diversity,
            self.campaign_summary,
            self.payment_summary,
            self.fraud_risk,
            self.as_of,
        ))

    @cached_property
    def payment_profile(self) -> DataFrame:
        return marts.payment_profile(self.dimension, self.payment_summary, self.fraud_risk, self.as_of)

    @cached_property
    def segmentation_features(self) -> DataFrame:
        return self.staged(
            "feat_customer_segmentation", features.segmentation_features(self.profile, self.as_of)
        )

    @cached_property
    def fraud_features(self) -> DataFrame:
        return self.staged(
            "feat_fraud_behavior", features.fraud_features(self.payment_profile, self.fraud_signals, self.as_of)
        )

    @cached_property
    def personalization_features(self) -> DataFrame:
        return features.personalization_features(self.profile, self.top_categories, self.as_of)

    def quality_checks(self) -> list[tuple[str, str, str, DataFrame]]:
        """Declared rules as (rule, model, severity, violating rows)."""
        checks: list[tuple[str, str, str, DataFrame]] = []
        raw = self.raw_tables()
        for name, fields in quality.REQUIRED_FIELDS.items():
            for f in fields:
                severity = "warn" if (name, f) == ("raw_customers", "email") else "error"
                checks.append((f"not_null_{f}", name, severity, quality.check_not_null(raw[name], f)))
        keys = {
            "stg_customers": (self.customers, "customer_id"),
            "stg_orders": (self.orders, "order_id"),
            "stg_order_items": (self.order_items, "order_item_id"),
            "stg_products": (self.products, "product_id"),
            "stg_transactions": (self.transactions, "transaction_id"),
            "stg_events": (self.events, "event_id"),
            "stg_campaigns": (self.campaigns, "campaign_response_id"),
            "dim_customers": (self.dimension, "customer_sk"),
            "fct_customer_value": (self.profile, "customer_id"),
        }
        for model, (df, key) in keys.items():
            checks.append((f"unique_{key}", model, "error", quality.check_unique(df, key)))
            checks.append((f"not_null_{key}", model, "error", quality.check_not_null(df, key)))
        cleaned = self.cleaned()
        for col, (table, values, severity) in quality.ACCEPTED_VALUES.items():
            checks.append(
                (f"accepted_values_{col}", f"stg_{table}", severity,
                 quality.check_accepted_values(cleaned[table], col, values))
            )
        for model, child in (
            ("stg_orders", self.orders), ("fct_transactions", self.transactions),
            ("fct_campaigns", self.campaigns),
        ):
            checks.append(
                ("relationships_customer_id", model, "warn",
                 quality.check_relationship(child, "customer_id", self.customers, "customer_id"))
            )
        checks.append(
            ("feature_norm_bounds", "feat_customer_segmentation", "error",
             quality.check_bounds(self.segmentation_features, features.SEGMENTATION_NORMS))
        )
        checks.append(
            ("revenue_floor", "fct_orders", "warn", orders.revenue_floor_violations(self.orders))
        )
        fresh = quality.source_freshness(raw, self.as_of)
        checks.append(("source_freshness_error", "sources", "error", fresh.where("status = 'error'")))
        checks.append(("source_freshness_warn", "sources", "warn", fresh.where("status = 'warn'")))
        return checks

    def quality_report(self) -> DataFrame:
        """One row per rule of the catalog with its failure count and status.

        Row-level rules of a table share one aggregate pass over it, and so do
        its unique columns. With a staging folder every table is computed once.
        """
        c = F.col
        more = {
            "stg_orders": [("revenue_floor", "warn", ~c("is_cancelled_or_returned") & (c("net_revenue") < -500))],
            "feat_customer_segmentation": [
                (f"bounds_{n}", "error", (c(n) < 0) | (c(n) > 1)) for n in features.SEGMENTATION_NORMS
            ],
        }
        parts = [rules.table_report(df, name, more.get(name, [])) for name, df in self.checked_tables().items()]
        fresh = quality.source_freshness(self.raw_tables(), self.as_of)
        parts.append(
            quality.rule_counts(fresh, "sources", [
                ("source_freshness_error", "error", c("status") == "error"),
                ("source_freshness_warn", "warn", c("status") == "warn"),
            ])
        )
        orphans = quality.orphan_counts(self.orders, self.customers)
        parts.append(
            orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
                F.lit("relationships_customer_id").alias("rule"), F.lit("stg_orders").alias("model"),
                F.lit("warn").alias("severity"), "failures",
            )
        )
        return quality.with_status(reduce(DataFrame.unionByName, parts))

    def checked_tables(self) -> dict[str, DataFrame]:
        """Every table that has rules in the catalog, by its name there."""
        return {
            **self.raw_tables(),
            **{f"stg_{name}": df for name, df in self.cleaned().items()},
            "int_customer_orders": self.order_measures,
            "int_customer_transactions": self.payment_summary,
            "int_customer_fraud_signals": self.fraud_risk,
            "int_session_features": self.session_summary,
            "int_product_affinity": self.product_affinity,
            "dim_customers": self.dimension,
            "fct_orders": self.order_facts,
            "fct_transactions": self.payment_facts,
            "fct_campaigns": self.campaign_facts,
            "fct_customer_value": self.profile,
            "feat_customer_segmentation": self.segmentation_features,
            "feat_fraud_behavior": self.fraud_features,
            "feat_personalization": self.personalization_features,
            "date_spine": segments.date_spine(self.spark),
        }

    def kpi_summary(self) -> DataFrame:
        return metrics.kpi_summary(self.profile)

    def kpi_breakdowns(self) -> DataFrame:
        return metrics.kpi_breakdowns(self.profile)


def daily_build(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    as_of: datetime | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the full daily build and return its quality report.

    Writes under ``out_dir``: ``dim_customers``, ``fct_orders``,
    ``fct_transactions``, ``fct_campaigns``, ``fct_customer_value`` (full
    refreshes), the three feature tables (upserted, one new version per run),
    ``customer_history`` (versioned type-2), ``metrics`` and ``kpi_*`` tables,
    ``quality_report``, the ``activation_feed`` (partitioned by date and channel)
    and an appended ``audit_log``. The dimension, the facts and the profile are
    written first and every later output reads them back from storage.
    """
    from clientele.plans.maintenance import (
        audit_records,
        refresh_feature_table,
        snapshot_history,
    )
    from clientele.sources.tables import append_table, write_table

    out = out_dir.rstrip("/")
    b = CustomerBuild(spark, raw_dir, as_of, stage_dir=f"{out}/staging")
    for attribute, name in WRITTEN_FIRST.items():
        write_table(getattr(b, attribute), f"{out}/{name}")
        b.__dict__[attribute] = spark.read.parquet(f"{out}/{name}")
    profile = b.profile

    refresh_feature_table(
        spark, f"{out}/feat_customer_segmentation",
        lambda newer: features.segmentation_features(newer, b.as_of, scale_over=profile),
        profile, active_only=True,
    )
    refresh_feature_table(
        spark, f"{out}/feat_fraud_behavior",
        lambda newer: features.fraud_features(newer, b.fraud_signals, b.as_of),
        profile,
    )
    refresh_feature_table(
        spark, f"{out}/feat_personalization",
        lambda newer: features.personalization_features(newer, b.top_categories, b.as_of),
        profile,
    )
    snapshot_history(spark, history_dir or f"{out}/customer_history", b.customers, b.as_of,
                     seed=b.raw.snapshots() if history_dir is None else None)

    write_table(
        profile.select("customer_id", "customer_sk", *features.next_best_action(), F.lit(b.clock.today).alias("feed_date")),
        f"{out}/activation_feed",
        partition_by=["feed_date", "recommended_channel"],
    )
    write_table(metrics.metrics(profile), f"{out}/metrics")
    write_table(metrics.kpi_summary(profile), f"{out}/kpi_summary")
    write_table(metrics.kpi_breakdowns(profile), f"{out}/kpi_breakdowns")
    write_table(b.quality_report(), f"{out}/quality_report")
    append_table(audit_records(spark, b, f"{out}/audit_log"), f"{out}/audit_log")
    return spark.read.parquet(f"{out}/quality_report")
