"""Cleaning rules on small hand-built deliveries.

All ids, names and e-mail addresses below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from clientele.config import DEFAULT_AS_OF
from clientele.operators import cleaning
from clientele.sources.raw import raw_schema


def _raw(spark, name, rows):
    """A raw feed from dicts; numbers given for decimal columns are converted."""
    from decimal import Decimal

    from pyspark.sql.types import DecimalType

    schema = raw_schema(name)
    full = [{f.name: None for f in schema} | r for r in rows]

    def value(f, v):
        if v is not None and isinstance(f.dataType, DecimalType):
            return Decimal(str(v))
        return v

    return spark.createDataFrame([tuple(value(f, r[f.name]) for f in schema) for r in full], schema)


def test_newest_delivery_wins_and_keys_are_normalised(spark):
    rows = [
        {"customer_id": " A1 ", "email": "x@example.com", "loyalty_tier": "Gold ", "_source_file": "f1",
         "_loaded_at": datetime(2025, 3, 3)},
        {"customer_id": "a1", "email": "y@example.com", "loyalty_tier": " SILVER", "_source_file": "f2",
         "_loaded_at": datetime(2025, 3, 4)},
    ]
    out = cleaning.clean_customers(_raw(spark, "raw_customers", rows)).collect()
    assert len(out) == 1
    assert (out[0].customer_id, out[0].email, out[0].loyalty_tier, out[0].loyalty_tier_rank) == (
        "a1", "y@example.com", "silver", 2)


def test_invalid_newest_delivery_removes_the_entity(spark):
    rows = [
        {"customer_id": "c1", "email": "ok@example.com", "_source_file": "f", "_loaded_at": datetime(2025, 1, 1)},
        {"customer_id": "C1", "email": None, "_source_file": "f", "_loaded_at": datetime(2025, 2, 1)},
    ]
    assert cleaning.clean_customers(_raw(spark, "raw_customers", rows)).count() == 0


def test_age_and_tenure_bands(spark):
    rows = [
        {"customer_id": "a", "email": "a@e", "date_of_birth": date(1999, 12, 31), "signup_date": date(2025, 12, 2),
         "_source_file": "f", "_loaded_at": datetime(2025, 1, 1)},
        {"customer_id": "b", "email": "b@e", "date_of_birth": date(2012, 5, 1), "signup_date": None,
         "_source_file": "f", "_loaded_at": datetime(2025, 1, 1)},
        {"customer_id": "c", "email": "c@e", "date_of_birth": None, "signup_date": date(2025, 1, 1),
         "_source_file": "f", "_loaded_at": datetime(2025, 1, 1)},
    ]
    got = {
        r.customer_id: (r.age_years, r.age_band, r.tenure_days, r.tenure_band, r.is_active)
        for r in cleaning.clean_customers(_raw(spark, "raw_customers", rows), DEFAULT_AS_OF).collect()
    }
    assert got["a"] == (27, "Millennial (25-34)", 30, "new", True)
    assert got["b"] == (14, "Gen Z (18-24)", None, "loyal", True)
    assert got["c"] == (None, "Boomer+ (55+)", 365, "established", True)


def test_event_calendar_parts_and_identity(spark):
    rows = [
        {"event_id": "E1", "customer_id": "   ", "anonymous_id": " ANON-1 ", "event_type": " Product_View",
         "event_timestamp": datetime(2025, 1, 5, 23, 0), "_source_file": "f", "_loaded_at": datetime(2025, 1, 6)},
        {"event_id": "E2", "customer_id": None, "anonymous_id": "anon-2", "event_type": "search",
         "event_timestamp": datetime(2025, 1, 6, 7, 0), "_source_file": "f", "_loaded_at": datetime(2025, 1, 6)},
    ]
    out = {r.event_id: r for r in cleaning.clean_events(_raw(spark, "raw_clickstream", rows)).collect()}
    e1, e2 = out["e1"], out["e2"]
    assert (e1.event_day_of_week, e1.is_weekend, e1.time_of_day, e1.is_product_view) == (0, True, "night", True)
    assert (e1.customer_id, e1.identity_type, e1.resolved_user_id) == ("", "authenticated", "anon-1")
    assert (e2.identity_type, e2.resolved_user_id, e2.time_of_day, e2.is_search) == (
        "anonymous", "anon-2", "morning", True)


def test_campaign_hours_count_boundaries(spark):
    rows = [
        {"campaign_response_id": "R1", "customer_id": "c1", "sent_at": datetime(2025, 1, 1, 10, 59),
         "opened_at": datetime(2025, 1, 1, 11, 1), "clicked_at": datetime(2025, 1, 1, 9, 30),
         "_source_file": "f", "_loaded_at": datetime(2025, 1, 2)},
    ]
    r = cleaning.clean_campaigns(_raw(spark, "raw_campaigns", rows)).collect()[0]
    assert (r.hours_to_open, r.hours_to_click, r.hours_to_convert, r.engagement_level) == (1, -1, None, "clicked")
    assert float(r.conversion_amount) == 0.0


def test_latest_delivery_counts_every_delivery_and_keeps_null_keys(spark):
    rows = [
        {"event_id": "E1", "_source_file": "f", "_loaded_at": datetime(2025, 1, 1)},
        {"event_id": " e1", "_source_file": "f", "_loaded_at": datetime(2025, 1, 3)},
        {"event_id": None, "_source_file": "f", "_loaded_at": datetime(2025, 1, 2)},
        {"event_id": None, "_source_file": "f", "_loaded_at": datetime(2025, 1, 4)},
    ]
    got = {r.event_id: (r._loaded_at, r.deliveries) for r in cleaning.latest_delivery(_raw(spark, "raw_clickstream", rows)).collect()}
    assert got == {"e1": (datetime(2025, 1, 3), 2), None: (datetime(2025, 1, 4), 2)}
