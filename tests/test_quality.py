"""Each data-quality check catches a planted fault and passes clean input."""

from __future__ import annotations

from datetime import datetime

from clientele.operators import quality
from tests.test_cleaning import _raw


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([("a", "gold", 0.5), ("a", "diamond", 1.5), (None, None, -0.1)], "k string, t string, x double")
    assert {r.k: r.occurrences for r in quality.check_unique(df, "k").collect()} == {"a": 2}
    assert quality.check_not_null(df, "k").count() == 1
    assert [r.t for r in quality.check_accepted_values(df, "t", ["gold"]).collect()] == ["diamond"]
    assert sorted(r.bad_columns for r in quality.check_bounds(df, ["x"]).collect()) == [1, 1]
    parent = spark.createDataFrame([("a",)], "k string")
    child = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r.k for r in quality.check_relationship(child, "k", parent, "k").collect()] == ["b"]


def test_segment_catalog_check(spark):
    seg = spark.createDataFrame([(0,), (1,), (1,), (7,)], "segment_id int")
    got = sorted(tuple(r) for r in quality.segment_catalog_violations(spark, seg).collect())
    assert got == [(1, 2), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_freshness_grades(spark):
    as_of = datetime(2026, 1, 1, 6)
    raw = {
        "raw_transactions": _raw(spark, "raw_transactions", [{"_source_file": "f", "_loaded_at": datetime(2026, 1, 1, 3)}]),
        "raw_orders": _raw(spark, "raw_orders", [{"_source_file": "f", "_loaded_at": datetime(2025, 12, 30, 6)}]),
        "raw_products": _raw(spark, "raw_products", [{"_source_file": "f", "_loaded_at": datetime(2026, 1, 1, 5)}]),
    }
    got = {r.table_name: (r.age_hours, r.status) for r in quality.source_freshness(raw, as_of).collect()}
    assert got == {"raw_transactions": (3.0, "warn"), "raw_orders": (48.0, "warn"), "raw_products": (1.0, "pass")}


def test_quality_report_status(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    ok = bad.limit(0)
    rep = {r.rule: (r.failures, r.status, r.blocks_publication) for r in quality.quality_report(
        [("r1", "m", "error", bad), ("r2", "m", "warn", bad), ("r3", "m", "error", ok)]).collect()}
    assert rep == {"r1": (1, "error", True), "r2": (1, "warn", False), "r3": (0, "pass", False)}


def test_quality_report_agrees_with_the_individual_checks(spark, sf001, tmp_path):
    from clientele.plans.build import CustomerBuild

    b = CustomerBuild(spark, sf001, stage_dir=str(tmp_path))
    report = {(r.rule, r.model): r for r in b.quality_report().collect()}
    nulls = {(r.table_name, r.column_name): r.null_rows for r in quality.required_field_nulls(b.raw_tables()).collect()}
    for (table, col), n in nulls.items():
        assert report[(f"not_null_{col}", table)].failures == n
    bad = {}
    for r in quality.accepted_value_violations(b.cleaned()).collect():
        bad[r.column_name] = bad.get(r.column_name, 0) + r.rows
    for col, (table, _, severity) in quality.ACCEPTED_VALUES.items():
        row = report[(f"accepted_values_{col}", f"stg_{table}")]
        assert row.failures == bad.get(col, 0)
        assert row.status == ("pass" if row.failures == 0 else severity)
    assert report[("unique_order_id", "stg_orders")].failures == 0
    orphans = quality.orphan_customers(b.customers, b.orders, b.transactions, b.campaigns)
    n_orders = orphans.where("child_table = 'orders'").groupBy().sum("rows").first()[0] or 0
    assert report[("relationships_customer_id", "stg_orders")].failures == n_orders
    assert all(r.failures == 0 for (rule, _), r in report.items() if rule.startswith("bounds_"))


def test_violating_rows_agree_with_the_report(spark, tmp_path):
    import os

    from clientele.plans.build import CustomerBuild

    b = CustomerBuild(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), stage_dir=str(tmp_path))
    report = {(r.rule, r.model): r.failures for r in b.quality_report().collect()}
    checked = 0
    for rule, model, _, rows in b.quality_checks():
        if (rule, model) in report:
            assert rows.count() == report[(rule, model)], (rule, model)
            checked += 1
    assert checked >= 30


def test_planted_errors_in_every_table_show_up(spark):
    """Two made-up rows per table: one without any value, one repeated and with labels nobody accepts."""
    from pyspark.sql import functions as F

    from clientele.operators import rules

    for model, table in rules.RULES.items():
        columns = sorted({*table.unique.split(), *table.required.split(), *table.labels.split(), "customer_id", "customer_sk"})
        texts = ", ".join(f"{c} string" for c in columns)
        rows = [tuple([None] * len(columns)), tuple(["0"] * len(columns)), tuple(["0"] * len(columns))]
        got = {r.rule: r.failures for r in rules.table_report(spark.createDataFrame(rows, texts), model).collect()}
        want = {f"unique_{c}": 1 for c in table.unique.split()} | {f"not_null_{c}": 1 for c in table.required.split()}
        want |= {f"accepted_values_{c}": 2 for c in table.labels.split()}
        assert got == want | ({"relationships_customer_id": 0} if table.known_customers else {}), model
    orphan = spark.createDataFrame([tuple(["x"] * len(columns))], texts).withColumn("customer_sk", F.lit(None).cast("string"))
    for column in rules.RULES["fct_orders"].required.split() + ["order_status", "channel"]:
        if column not in orphan.columns:
            orphan = orphan.withColumn(column, F.lit("x"))
    assert {r.rule: r.failures for r in rules.table_report(orphan, "fct_orders").collect()}["relationships_customer_id"] == 1


def test_a_planted_error_in_a_summary_is_reported(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from clientele.plans.build import CustomerBuild

    b = CustomerBuild(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), stage_dir=str(tmp_path))
    summaries = ["order_measures", "payment_summary", "fraud_risk", "session_summary", "product_affinity"]
    for name, df in {name: getattr(b, name) for name in summaries}.items():
        nothing = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema))
        b.__dict__[name] = df.unionByName(nothing)
    report = {(r.rule, r.model): r for r in b.quality_report().collect()}
    models = ["int_customer_orders", "int_customer_transactions", "int_customer_fraud_signals", "int_session_features", "int_product_affinity"]
    assert all(report["not_null_customer_id", model].failures == 1 for model in models)
    assert all(report["not_null_customer_id", model].blocks_publication for model in models)
    assert len(report) >= 265
