"""Data-quality checks. A check returns its violating rows; no rows means pass.

All checks are single aggregation passes or anti joins, so they scale with
the tables they read and never bring rows to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import ntz
from clientele.sources.raw import RAW_KEYS

#: Fields the cleaners require, per raw feed, in declaration order.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "raw_customers": ["customer_id", "email"],
    "raw_orders": ["order_id", "customer_id"],
    "raw_order_items": ["order_item_id", "order_id", "product_id"],
    "raw_transactions": ["transaction_id", "customer_id"],
    "raw_clickstream": ["event_id", "event_timestamp"],
    "raw_campaigns": ["campaign_response_id", "customer_id", "sent_at"],
    "raw_products": ["product_id", "product_name"],
}

#: Accepted label values after cleaning: column -> (cleaned table, values, severity).
ACCEPTED_VALUES: dict[str, tuple[str, list[str], str]] = {
    "loyalty_tier": ("customers", ["bronze", "silver", "gold", "platinum"], "error"),
    "acquisition_channel": (
        "customers", ["organic", "paid_search", "referral", "social", "email", "direct"], "warn"),
    "order_status": (
        "orders", ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"], "error"),
    "channel": ("orders", ["web", "mobile_app", "in_store"], "warn"),
    "payment_method": ("orders", ["credit_card", "debit_card", "paypal", "wallet", "bnpl"], "warn"),
    "payment_status": (
        "transactions", ["authorized", "failed", "refunded", "chargeback", "pending"], "error"),
    "device_type": ("transactions", ["mobile", "desktop", "tablet"], "warn"),
    "event_type": (
        "events",
        ["page_view", "product_view", "add_to_cart", "remove_from_cart", "checkout_start",
         "checkout_complete", "purchase", "search", "login", "logout"],
        "warn",
    ),
    "campaign_type": ("campaigns", ["email", "push", "sms", "display", "paid_social"], "error"),
    "category": (
        "order_items", ["electronics", "apparel", "home", "sports", "beauty", "accessories"], "warn"),
    "price_band": ("products", ["budget", "mid", "premium", "luxury"], "warn"),
}

#: Freshness limits in hours, (warn after, error after); feeds not listed use the default.
FRESHNESS_LIMITS = {"raw_transactions": (2, 6), "raw_clickstream": (2, 6)}
DEFAULT_FRESHNESS = (25, 49)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose non-null value is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no parent."""
    return child.where(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias(col)).distinct(), col, "left_anti"
    )


def check_bounds(df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Rows with any of ``cols`` outside [lo, hi], with the number of offending columns; nulls pass."""
    bad = sum(F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False)).cast("int") for c in cols)
    return df.select("*", bad.cast("int").alias("bad_columns")).where(F.col("bad_columns") > 0)


def duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw key values delivered more than once per feed, compared exactly as stored."""
    parts = []
    for name in sorted(raw):
        key = RAW_KEYS[name]
        parts.append(
            check_unique(raw[name].select(F.col(key).alias("key_value")), "key_value").select(
                F.lit(name).alias("table_name"), "key_value", "occurrences"
            )
        )
    return _union(parts)


def required_field_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required field, zeros included; one aggregate per feed."""
    parts = []
    for name, fields in REQUIRED_FIELDS.items():
        counts = raw[name].agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
        stacked = F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("null_rows")) for f in fields]
            )
        )
        parts.append(counts.select(stacked).select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union(parts)


def accepted_value_violations(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Cleaned label values outside each column's accepted list, with row counts and severity."""
    parts = []
    for col, (table, values, severity) in ACCEPTED_VALUES.items():
        parts.append(
            check_accepted_values(cleaned[table].select(col), col, values)
            .groupBy(F.col(col).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(col).alias("column_name"), "bad_value", "rows", F.lit(severity).alias("severity")
            )
        )
    return _union(parts)


def orphan_counts(child: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids of ``child`` that match no clean customer, with their ``rows``.

    Rows are counted before the join, so a customer with very many is one row in it.
    """
    counts = child.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return check_relationship(counts, "customer_id", customers, "customer_id")


def orphan_customers(
    customers: DataFrame, orders: DataFrame, txns: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Customer ids in orders, payments and campaign responses that match no clean customer."""
    children = {"orders": orders, "transactions": txns, "campaigns": campaigns}
    return _union(
        [
            orphan_counts(child, customers).select(F.lit(label).alias("child_table"), "customer_id", "rows")
            for label, child in children.items()
        ]
    )


def source_freshness(raw: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of each feed's newest load against its warn and error limits."""
    parts = []
    for name in sorted(raw):
        warn, error = FRESHNESS_LIMITS.get(name, DEFAULT_FRESHNESS)
        newest = raw[name].agg(F.max("_loaded_at").alias("max_loaded_at"))
        age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz(as_of)) / F.lit(3.6e9)
        parts.append(
            newest.select(
                F.lit(name).alias("table_name"), "max_loaded_at", age.cast("double").alias("age_hours")
            ).withColumn(
                "status",
                F.when(F.col("age_hours") > error, "error")
                .when(F.col("age_hours") > warn, "warn")
                .otherwise("pass"),
            )
        )
    return _union(parts)


def revenue_floor(order_facts: DataFrame, floor: str = "-500.00") -> DataFrame:
    from clientele.operators.orders import revenue_floor_violations

    return revenue_floor_violations(order_facts, floor)


def segment_catalog_violations(spark: SparkSession, segments: DataFrame, expected: int = 6) -> DataFrame:
    """Duplicate segment ids with their count, plus missing ids 0..expected-1 with count 0."""
    dup = check_unique(segments.select("segment_id"), "segment_id").select(
        "segment_id", F.col("occurrences").alias("count")
    )
    wanted = spark.range(expected).select(F.col("id").cast("int").alias("segment_id"))
    missing = wanted.join(segments.select("segment_id"), "segment_id", "left_anti").select(
        "segment_id", F.lit(0).cast("bigint").alias("count")
    )
    return dup.unionByName(missing)


def stored_catalog_findings(catalogs: DataFrame, expected: int = 6) -> DataFrame:
    """Segment ids that a stored catalog holds more than once, or lacks (``row_count`` 0)."""
    counts = catalogs.groupBy("catalog_id", "segment_id").agg(F.count("*").alias("row_count"))
    wanted = F.sequence(F.lit(0).cast("bigint"), F.lit(expected - 1).cast("bigint"))
    inside = F.when(F.col("segment_id").between(0, expected - 1), F.col("segment_id"))
    missing = counts.groupBy("catalog_id").agg(F.array_except(wanted, F.collect_set(inside)).alias("_missing"))
    missing = missing.select("catalog_id", F.explode("_missing").alias("segment_id"), F.lit(0).cast("bigint").alias("row_count"))
    return counts.where("row_count > 1").unionByName(missing)


def failure_log(null_counts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One audit failure record per required-field rule with nulls."""
    step = F.concat(F.lit("not_null_"), F.col("column_name"))
    return null_counts.where(F.col("null_rows") > 0).select(
        F.col("table_name").alias("model_name"),
        F.lit("DQ").alias("layer"),
        step.alias("step"),
        F.lit("FAILED").alias("status"),
        F.col("null_rows").alias("rows_failed"),
        F.concat(step, F.lit(" failed with "), F.col("null_rows").cast("string"), F.lit(" rows")).alias(
            "error_message"
        ),
        ntz(as_of).alias("created_at"),
    )


def quality_report(checks: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """One row per rule: (rule, model, severity, failures, status, blocks_publication).

    ``checks`` pairs each rule with the DataFrame of its violating rows; each
    count is its own aggregate and the results are stacked. An ``error`` rule
    with failures blocks publication; a ``warn`` rule does not.
    """
    parts = []
    for rule, model, severity, violations in checks:
        parts.append(
            violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(rule).alias("rule"),
                F.lit(model).alias("model"),
                F.lit(severity).alias("severity"),
                "failures",
            )
        )
    report = _union(parts)
    failed = F.col("failures") > 0
    return report.select(
        "*",
        F.when(~failed, "pass").otherwise(F.col("severity")).alias("status"),
        (failed & (F.col("severity") == "error")).alias("blocks_publication"),
    )


def rule_counts(df: DataFrame, model: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Failure counts of several row-level rules over one table in a single aggregate.

    ``rules`` are (rule, severity, violation predicate); the one-row result is
    unpivoted to one row per rule.
    """
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}") for i, (_, _, pred) in enumerate(rules)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(model).alias("model"),
                        F.lit(severity).alias("severity"),
                        F.col(f"_r{i}").alias("failures"),
                    )
                    for i, (rule, severity, _) in enumerate(rules)
                ]
            )
        )
    )


def duplicate_count(df: DataFrame, key: str, model: str, severity: str = "error") -> DataFrame:
    """Number of non-null key values occurring more than once, as one rule row."""
    return check_unique(df.select(key), key).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(f"unique_{key}").alias("rule"), F.lit(model).alias("model"), F.lit(severity).alias("severity"),
        "failures",
    )


def with_status(report: DataFrame) -> DataFrame:
    """Add ``status`` (pass, warn or error) and ``blocks_publication`` to rule rows."""
    failed = F.col("failures") > 0
    return report.select(
        "rule",
        "model",
        "severity",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(~failed, "pass").otherwise(F.col("severity")).alias("status"),
        (failed & (F.col("severity") == "error")).alias("blocks_publication"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, sorted by name; every stored row counts."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in sorted(tables)
    ]
    return _union(parts).orderBy("table_name")
