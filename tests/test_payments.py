"""Rapid repeats against a brute-force count, and device sharing against its definition."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from clientele.operators import payments


def _brute_rapid(rows):
    by = {}
    for cust, ts in rows:
        if ts is not None:
            by.setdefault(cust, []).append(ts)
    out = {}
    for cust, times in by.items():
        times.sort()
        secs = [int(t.timestamp()) for t in times]
        out[cust] = sum(1 for a, b in zip(secs, secs[1:]) if b - a < 60)
    return out


def test_rapid_repeat_counts_match_brute_force(spark):
    rng = random.Random(7)
    base = datetime(2025, 12, 1)
    rows = []
    for _ in range(600):
        cust = f"c{rng.randint(0, 12)}"
        t = base + timedelta(seconds=rng.choice([rng.randint(0, 3600), rng.randint(0, 86400 * 20)]),
                             microseconds=rng.randint(0, 999999))
        rows.append((cust, t))
    rows += [("c1", base), ("c1", base), ("c2", None), ("hot", base)] + [
        ("hot", base + timedelta(seconds=59 * i)) for i in range(200)
    ]
    df = spark.createDataFrame(rows, "customer_id string, transaction_date timestamp_ntz")
    got = {r.customer_id: r.rapid_repeat_txn_count for r in payments.rapid_repeat_counts(df).collect()}
    want = _brute_rapid(rows)
    assert got == want


def test_device_sharing_counts_distinct_customers_over_thirty_days(spark):
    as_of = datetime(2026, 1, 1, 6)
    recent, old = as_of - timedelta(days=3), as_of - timedelta(days=90)
    rows = [("a", "d1", recent), ("a", "d1", recent), ("b", "d1", recent), ("c", "d1", old), ("c", "d2", old),
            ("d", None, recent)]
    df = spark.createDataFrame(rows, "customer_id string, device_id string, transaction_date timestamp_ntz")
    got = {r.device_id: (r.customers_per_device, r.txns_per_device) for r in payments.device_sharing(df, as_of).collect()}
    assert got == {"d1": (2, 3)}
    pairs = payments.customer_devices(df, as_of)
    shared = {r.customer_id: r.max_customers_per_device
              for r in payments.max_device_sharing(pairs, payments.device_sharing_from_pairs(pairs)).collect()}
    assert shared == {"a": 2, "b": 2, "c": 2}
