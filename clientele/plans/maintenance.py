"""Stateful table maintenance: feature upserts, history snapshots and audit logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.columns import ntz
from clientele.operators import history
from clientele.sources.tables import VersionedTable, path_exists

#: Cleaned tables reported by a build's audit records, as (step, attribute of the build).
AUDITED_STEPS = (
    ("stg_customers", "customers"),
    ("stg_orders", "orders"),
    ("stg_order_items", "order_items"),
    ("stg_products", "products"),
    ("stg_transactions", "transactions"),
    ("stg_events", "events"),
    ("stg_campaigns", "campaigns"),
)

AUDIT_SCHEMA = (
    "audit_id bigint, layer string, step string, status string, rows_loaded bigint, "
    "rows_failed bigint, started_at timestamp_ntz, completed_at timestamp_ntz, "
    "duration_seconds bigint, error_message string, created_at timestamp_ntz"
)


def refresh_feature_table(
    spark: SparkSession,
    root: str,
    build: Callable[[DataFrame], DataFrame],
    profile: DataFrame,
    key: str = "customer_id",
    active_only: bool = False,
) -> DataFrame:
    """Incremental refresh of a feature table stored as a :class:`VersionedTable`.

    Profile rows refreshed after the table's newest ``refreshed_at`` are turned
    into feature rows by ``build`` and upserted on ``key`` with the new schema;
    the merged state is committed as a new version and returned.
    """
    table = VersionedTable(spark, root)
    target = table.read()
    newer = history.newer_than_target(profile, target, "refreshed_at")
    if active_only:
        newer = newer.where(F.col("is_active"))
    merged = history.upsert(target, build(newer), key)
    version = table.commit(merged)
    return table.read(version)


def snapshot_history(
    spark: SparkSession,
    root: str,
    current: DataFrame,
    as_of: datetime,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Advance the versioned customer history by one type-2 snapshot and return the new state.

    ``seed`` is the history to start from when the table has no version yet.
    """
    table = VersionedTable(spark, root)
    existing = table.read()
    base = existing if existing is not None else seed
    if base is None:
        base = spark.createDataFrame(
            [],
            "customer_id string, email string, first_name string, last_name string, "
            "loyalty_tier string, loyalty_tier_rank int, is_active boolean, "
            "acquisition_channel string, region string, city string, state string, "
            "country string, tenure_band string, signup_date date, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz, scd_id string",
        )
    version = table.commit(history.scd2_snapshot(base, current, as_of))
    return table.read(version)


def audit_records(spark: SparkSession, build, audit_path: str) -> DataFrame:
    """One ``STAGING`` / ``SUCCESS`` record per cleaned table with its row count.

    ``audit_id`` continues after the largest id already in ``audit_path``; each
    count is its own one-row aggregate, so nothing but seven numbers is formed.
    """
    as_of = ntz(build.as_of)
    if path_exists(spark, audit_path):
        prev = spark.read.parquet(audit_path).agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("_prev"))
    else:
        prev = spark.range(1).select(F.lit(0).cast("bigint").alias("_prev"))
    rows = None
    for i, (step, attr) in enumerate(AUDITED_STEPS, start=1):
        one = getattr(build, attr).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(i).cast("bigint").alias("_i"), F.lit(step).alias("step"), "rows_loaded"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows.crossJoin(F.broadcast(prev)).select(
        (F.col("_prev") + F.col("_i")).cast("bigint").alias("audit_id"),
        F.lit("STAGING").alias("layer"),
        "step",
        F.lit("SUCCESS").alias("status"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.lit(None).cast("bigint").alias("rows_failed"),
        as_of.alias("started_at"),
        as_of.alias("completed_at"),
        F.lit(None).cast("bigint").alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        as_of.alias("created_at"),
    )


def audit_run(
    spark: SparkSession,
    audit_path: str,
    layer: str,
    step: str,
    status: str,
    rows_loaded: int = 0,
    at: datetime | None = None,
) -> DataFrame:
    """Append one run record; start, end and creation time are all ``at`` (default now),
    duration stays null. Returns the appended record."""
    stamp = ntz(at) if at is not None else F.localtimestamp().cast("timestamp_ntz")
    if path_exists(spark, audit_path):
        prev = spark.read.parquet(audit_path).agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("_prev"))
    else:
        prev = spark.range(1).select(F.lit(0).cast("bigint").alias("_prev"))
    record = prev.select(
        (F.col("_prev") + 1).cast("bigint").alias("audit_id"),
        F.lit(layer).alias("layer"),
        F.lit(step).alias("step"),
        F.lit(status).alias("status"),
        F.lit(rows_loaded).cast("bigint").alias("rows_loaded"),
        F.lit(None).cast("bigint").alias("rows_failed"),
        stamp.alias("started_at"),
        stamp.alias("completed_at"),
        F.lit(None).cast("bigint").alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        stamp.alias("created_at"),
    ).checkpoint()
    record.write.mode("append").parquet(audit_path)
    return record
