"""Values beyond the usual range are kept: dates, versions, ids and clock changes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clientele.functions.columns import second_boundaries
from clientele.operators import metrics
from clientele.operators.payments import rapid_repeat_counts
from clientele.sources.generate import key
from clientele.sources.segments import date_spine
from clientele.sources.tables import VersionedTable


def test_cohorts_outside_the_calendar_are_kept(spark):
    rows = [("a", datetime(2019, 11, 5), 1), ("b", datetime(2020, 2, 1), 2), ("c", datetime(2031, 3, 1), 3), ("d", None, 4)]
    profile = spark.createDataFrame(rows, "customer_id string, last_order_date timestamp_ntz, customer_value_score int")
    profile = profile.withColumn("total_revenue", F.lit(1).cast("decimal(12,2)"))
    months = metrics.metrics_by_time(profile, "month", fill_gaps=True).collect()
    assert sum(r.total_customers for r in months) == 4
    assert len(months) == 137 + 1  # November 2019 to March 2031, and customers without a date
    days = metrics.metrics_by_last_order_day(profile, date_spine(spark)).collect()
    assert sum(r.total_customers for r in days) == 4


def test_versions_go_on_after_six_digits(spark, tmp_path):
    root = tmp_path / "t"
    spark.range(1).write.parquet(f"{root}/version=999999")
    spark.range(2).write.parquet(f"{root}/version=1000000")
    assert max(VersionedTable(spark, str(root)).versions()) == 1000000


def test_long_ids_are_not_shortened(spark):
    ids = spark.range(999_995, 1_000_008).select(key("P", "id", 6).alias("k"))
    assert ids.distinct().count() == 13


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_seconds_ignore_clock_changes_of_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 01:59:59' AS a, TIMESTAMP_NTZ '2025-03-09 03:30:00.5' AS b")
        assert times.select(second_boundaries("a", "b")).first()[0] == 5401
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customers_with_undated_payments_only_have_no_repeats(spark):
    rows = [("a", None), ("a", None), ("b", datetime(2025, 1, 1, 0, 0, 1)), ("b", datetime(2025, 1, 1, 0, 0, 2)), ("b", None)]
    txns = spark.createDataFrame(rows, "customer_id string, transaction_date timestamp_ntz")
    assert {r.customer_id: r.rapid_repeat_txn_count for r in rapid_repeat_counts(txns).collect()} == {"a": 0, "b": 1}
