"""Incremental updates of stored customer tables against full rebuilds."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from clientele.operators import activity, changes
from clientele.plans.build import SUMMARY_READS, CustomerBuild
from clientele.sources.raw import RawTables
from tests.compare import assert_same_rows, duckdb_result

MARK = datetime(2025, 12, 25)

#: Customers named by any delivery of a record that has one after the mark.
TOUCHED = """
WITH named AS (
    SELECT 'c' feed, trim(lower(customer_id)) k, customer_id c, _loaded_at t FROM raw_customers UNION ALL
    SELECT 'o', trim(lower(order_id)), customer_id, _loaded_at FROM raw_orders UNION ALL
    SELECT 't', trim(lower(transaction_id)), customer_id, _loaded_at FROM raw_transactions UNION ALL
    SELECT 'e', trim(lower(event_id)), customer_id, _loaded_at FROM raw_clickstream UNION ALL
    SELECT 'm', trim(lower(campaign_response_id)), customer_id, _loaded_at FROM raw_campaigns UNION ALL
    SELECT 'i', trim(lower(order_item_id)), o.customer_id, i._loaded_at FROM raw_order_items i
    LEFT JOIN raw_orders o ON trim(lower(i.order_id)) = trim(lower(o.order_id))
), lines AS (  -- an order line's deliveries may name several orders
    SELECT 'i' feed, trim(lower(a.order_item_id)) k, o.customer_id c
    FROM raw_order_items a JOIN raw_orders o ON trim(lower(a.order_id)) = trim(lower(o.order_id))
), late AS (SELECT DISTINCT feed, k FROM named WHERE k IS NOT NULL AND t > TIMESTAMP '2025-12-25')
SELECT DISTINCT trim(lower(c)) customer_id FROM (SELECT feed, k, c FROM named UNION ALL SELECT * FROM lines) JOIN late USING (feed, k)
WHERE c IS NOT NULL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_touched_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    found = changes.touched_customers(RawTables(spark, data_dir), MARK)
    assert_same_rows(found.toPandas(), duckdb_result(data_dir, TOUCHED))


DAILY = """
SELECT customer_id, activity_date, orders, revenue, sum(orders) OVER w30 orders_30d, sum(revenue) OVER w90 revenue_90d
FROM (
    SELECT customer_id, CAST(order_date AS DATE) activity_date, count(*) orders, sum(net_revenue) revenue
    FROM orders WHERE order_date IS NOT NULL AND NOT is_cancelled_or_returned GROUP BY ALL
)
WINDOW w30 AS (PARTITION BY customer_id ORDER BY activity_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY customer_id ORDER BY activity_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW)
"""


def test_daily_activity_sums_trailing_days(spark, odd):
    """Orders alone, summed by another engine."""
    import duckdb

    build = CustomerBuild(spark, odd, reads=SUMMARY_READS)
    found = activity.daily_activity(build.orders, build.transactions.limit(0), build.sessions.limit(0))
    orders = build.orders.select("customer_id", "order_date", "net_revenue", "is_cancelled_or_returned").toPandas()
    con = duckdb.connect()
    con.register("orders", orders.astype({"net_revenue": float}))
    want = con.execute(DAILY).df()
    assert_same_rows(found.select(*want.columns).toPandas(), want, tol=1e-6)
