"""Properties: results do not depend on partitioning, and small helpers keep their promises."""

from __future__ import annotations

import json
import os
import tempfile
from clientele.plans import jobs
from clientele.sources.landing import with_load_metadata
from tests.compare import assert_same_rows


def test_results_do_not_change_with_partition_count(spark, data_root):
    raw = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = (
                jobs.customer_profile(spark, raw).toPandas(),
                jobs.rapid_repeat_payments(spark, raw).toPandas(),
                jobs.top_categories(spark, raw).toPandas(),
            )
        for a, b in zip(out["3"], out["17"]):
            assert_same_rows(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_load_metadata_names_the_file(spark):
    folder = tempfile.mkdtemp(prefix="meta-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"x": 1}, {"x": 2}], f)
    df = with_load_metadata(spark.read.option("multiLine", True).json(folder))
    rows = df.collect()
    assert len(rows) == 2 and all(r._source_file.endswith("a.json") for r in rows)
    assert all(r._loaded_at is not None for r in rows)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    raw = os.path.join(data_root, "sf0.001")
    names = ["clean_clickstream", "clean_campaigns", "session_summary", "rapid_repeat_payments",
             "customer_order_summary", "metrics_by_last_order_month", "source_freshness"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [getattr(jobs, n)(spark, raw).toPandas() for n in names]
        for a, b in zip(results["UTC"], results["America/Los_Angeles"]):
            assert_same_rows(a, b)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
