"""Metric catalogs: names are checked, time grains fill the calendar, audit ids grow."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clientele.operators import metrics
from clientele.plans.build import CustomerBuild
from clientele.plans.maintenance import audit_run
from clientele.sources.segments import date_spine


def test_unknown_metric_or_dimension_is_rejected(spark, sf001):
    profile = CustomerBuild(spark, sf001).profile
    with pytest.raises(ValueError):
        metrics.metrics(profile, ["no_such_metric"])
    with pytest.raises(ValueError):
        metrics.metrics(profile, ["total_customers"], ["no_such_dimension"])


def test_monthly_cohorts_fill_every_month_and_keep_all_customers(spark, sf001):
    profile = CustomerBuild(spark, sf001).profile.cache()
    out = metrics.metrics_by_time(profile, "month", fill_gaps=True).collect()
    months = sorted(r.period_start for r in out if r.period_start is not None)
    assert months == sorted(set(months))
    for a, b in zip(months, months[1:]):
        assert (b.year - a.year) * 12 + b.month - a.month == 1
    assert sum(r.total_customers for r in out) == profile.count()
    assert date_spine(spark).count() == 4018
    assert date_spine(spark).agg(F.min("date_day"), F.max("date_day")).first() == (date(2020, 1, 1), date(2030, 12, 31))
    profile.unpersist()


def test_audit_run_appends_increasing_ids(spark):
    path = tempfile.mkdtemp(prefix="audit-") + "/log"
    audit_run(spark, path, "STAGING", "stg_orders", "SUCCESS", 10, datetime(2026, 1, 1, 6))
    audit_run(spark, path, "MART", "fct_orders", "SUCCESS", 5)
    rows = spark.read.parquet(path).orderBy("audit_id").collect()
    assert [r.audit_id for r in rows] == [1, 2]
    assert rows[0].started_at == rows[0].completed_at == rows[0].created_at == datetime(2026, 1, 1, 6)
    assert rows[1].duration_seconds is None


def test_semantic_view_has_every_customer_once_and_all_revenue(spark, odd):
    from clientele.plans import jobs

    view = jobs.customer_semantic_view(spark, odd).toPandas()
    assert sorted(view["customer_id"]) == sorted(r.customer_id for r in jobs.customer_dimension(spark, odd).collect())
    assert view["total_revenue"].sum() == jobs.profile_metrics(spark, odd).first().total_revenue
    assert view[list(metrics.SEMANTIC_FACTS)].notna().all(axis=None)
