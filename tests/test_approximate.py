"""Approximate queries stay within their stated error against exact computations."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from clientele.operators import metrics, orders, sessions
from clientele.plans.build import CustomerBuild
from clientele.sources.export import export_kpis


def test_order_value_quantiles_within_one_percent_of_rank(spark, sf001):
    b = CustomerBuild(spark, sf001)
    valid = orders.valid_orders(b.orders).select("customer_id", "net_revenue").join(
        b.customers.select("customer_id", "loyalty_tier"), "customer_id", "left"
    )
    values = {}
    for r in valid.collect():
        values.setdefault(r.loyalty_tier, []).append(float(r.net_revenue))
    for r in orders.order_value_quantiles_by_tier(b.orders, b.customers).collect():
        vals = values[r.loyalty_tier]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert float(v) in vals
            below = sum(1 for x in vals if x <= float(v))
            assert abs(below - q * n) <= 0.01 * n + 1


def test_daily_active_users_within_five_percent(spark, sf001):
    events = CustomerBuild(spark, sf001).events
    exact = {
        r.event_date: r.n
        for r in events.groupBy("event_date").agg(F.count_distinct("resolved_user_id").alias("n")).collect()
    }
    for r in sessions.daily_active_users(events).collect():
        assert abs(r.active_users - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_kpi_export_document(spark, sf001, tmp_path):
    b = CustomerBuild(spark, sf001)
    doc = json.loads(export_kpis(metrics.kpi_summary(b.profile), metrics.kpi_breakdowns(b.profile),
                                 str(tmp_path / "kpi"), b.as_of).first().document)
    assert doc["updated_at"] == "2026-01-01 06:00 UTC"
    assert sum(isinstance(v, list) for v in doc.values()) == 12
    assert sum(not isinstance(v, list) for v in doc.values()) == 19
    tiers = doc["total_customers_by_loyalty_tier"]
    assert [t["value"] for t in tiers] == sorted((t["value"] for t in tiers), reverse=True)
    assert sum(t["value"] for t in tiers) == doc["total_customers"]
