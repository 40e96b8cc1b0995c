"""Order summaries: line-weighted as published, and the order-grain correction."""

from __future__ import annotations

from datetime import datetime

from clientele.operators import cleaning, orders
from tests.test_cleaning import _raw


def _orders(spark):
    o = _raw(spark, "raw_orders", [
        {"order_id": "O1", "customer_id": "C1", "order_date": datetime(2025, 12, 20, 10), "order_status": "delivered",
         "total_amount": 100, "discount_amount": 0, "channel": "web", "_source_file": "f", "_loaded_at": datetime(2025, 12, 21)},
        {"order_id": "O2", "customer_id": "C1", "order_date": datetime(2025, 6, 1, 10), "order_status": "shipped",
         "total_amount": 40, "discount_amount": 0, "channel": "app", "_source_file": "f", "_loaded_at": datetime(2025, 6, 2)},
        {"order_id": "O3", "customer_id": "C1", "order_date": datetime(2025, 6, 1, 10), "order_status": "returned",
         "total_amount": 70, "discount_amount": 0, "channel": "app", "_source_file": "f", "_loaded_at": datetime(2025, 6, 2)},
    ])
    i = _raw(spark, "raw_order_items", [
        {"order_item_id": f"O1-{n}", "order_id": "O1", "product_id": "P1", "quantity": 1, "unit_price": 10,
         "line_total": 10, "category": "home", "_source_file": "f", "_loaded_at": datetime(2025, 12, 21)}
        for n in range(3)
    ])
    return cleaning.clean_orders(o), cleaning.clean_order_items(i)


def test_line_grain_counts_each_order_once_per_line(spark):
    o, i = _orders(spark)
    r = orders.order_summary(o, i).collect()[0]
    assert r.total_orders == 2
    assert float(r.total_revenue) == 340.0
    assert r.avg_order_value == 85.0
    assert r.preferred_channel == "web"
    assert (r.returned_orders, r.return_rate) == (0, 0.0)


def test_order_grain_counts_each_order_once_and_measures_returns(spark):
    o, _ = _orders(spark)
    r = orders.order_summary_by_order(o).collect()[0]
    assert (r.total_orders, float(r.total_revenue), r.avg_order_value) == (2, 140.0, 70.0)
    assert (r.all_orders, r.returned_orders, round(r.return_rate, 6)) == (3, 1, round(1 / 3, 6))
