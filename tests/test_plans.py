"""Plan shape: no Python in the core plans, no Cartesian products, partitioned windows,
and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

from clientele.plans.build import CustomerBuild
from clientele.operators import payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_jvm_only_and_has_no_cartesian_product(spark, sf001):
    b = CustomerBuild(spark, sf001)
    for df in (b.profile, b.segmentation_features, b.fraud_features, b.kpi_breakdowns()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_deduplication_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(CustomerBuild(spark, sf001).events)
    assert "WindowGroupLimit" in plan


def test_filters_and_pruning_reach_the_scan(spark, sf001, tmp_path):
    from clientele.operators.cleaning import latest_delivery
    from clientele.sources.raw import RawTables

    plan = _plan(latest_delivery(RawTables(spark, sf001).clickstream))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_id:string,_loaded_at:timestamp_ntz>" in scan

    staged = CustomerBuild(spark, sf001, stage_dir=str(tmp_path))
    plan = _plan(payments.device_sharing(staged.transactions, staged.as_of))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "page_url" not in scan and "ip_address" not in scan and "amount" not in scan
    assert "IsNotNull(device_id)" in scan
    plan = _plan(payments.rapid_repeats(staged.transactions, staged.as_of))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(transaction_date" in scan


def test_a_job_reads_only_the_raw_columns_it_uses(spark, sf001):
    from clientele.plans import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # print the schema in full
    try:
        plan = _plan(jobs.category_browsing(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    read = {"event_id", "customer_id", "event_timestamp", "event_type", "category", "_source_file", "_loaded_at"}
    assert len(scans) == 1
    assert {part.split(":")[0] for part in scans[0].split("ReadSchema: struct<")[1].rstrip("> ").split(",")} == read
