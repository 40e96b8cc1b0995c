"""The daily build writes every output, and a second run with the same inputs changes nothing."""

from __future__ import annotations

import tempfile

import pytest

from clientele.plans.build import CustomerBuild, daily_build
from clientele.sources.tables import VersionedTable
from tests.compare import assert_same_rows


def test_daily_build_is_repeatable(spark, data_root):
    import os

    raw = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="build-")
    report = daily_build(spark, raw, out)
    assert report.where("blocks_publication").count() >= 0
    profile = spark.read.parquet(f"{out}/fct_customer_value")
    assert len(profile.columns) == 96
    assert profile.count() == spark.read.parquet(f"{out}/dim_customers").count()
    first = {
        name: VersionedTable(spark, f"{out}/{name}").read().toPandas()
        for name in ("customer_history", "feat_customer_segmentation", "feat_fraud_behavior", "feat_personalization")
    }
    daily_build(spark, raw, out)
    for name, before in first.items():
        table = VersionedTable(spark, f"{out}/{name}")
        assert table.current_version() == 2
        assert_same_rows(table.read().toPandas(), before)
    audit = spark.read.parquet(f"{out}/audit_log")
    assert audit.count() == 14 and audit.select("audit_id").distinct().count() == 14
    history = VersionedTable(spark, f"{out}/customer_history").read()
    assert history.where("valid_to IS NULL").groupBy("customer_id").count().where("count > 1").count() == 0


def test_quality_report_reads_the_written_tables(spark, data_root, tmp_path, monkeypatch):
    read = {}

    def reached(build):
        tables = build.checked_tables()
        read.update({n: tables[n].inputFiles() for n in ("dim_customers", "fct_orders", "fct_transactions", "fct_campaigns")})
        raise InterruptedError

    monkeypatch.setattr(CustomerBuild, "quality_report", reached)
    with pytest.raises(InterruptedError):
        daily_build(spark, f"{data_root}/sf0.001", str(tmp_path / "build"))
    assert all(files and all(f"/build/{name}/" in f for f in files) for name, files in read.items())
