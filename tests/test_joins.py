"""Joins with heavy keys: same rows as a plain join, and no task that holds a whole heavy key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientele.operators.joins import heavy_keys, look_up
from tests.compare import assert_same_rows


@pytest.fixture
def plain_shuffles(spark):
    """No automatic broadcasts and no adaptive splitting, so that only the join itself spreads rows."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_heavy_keys_are_spread(spark, plain_shuffles):
    """One customer has a third of all rows, an unknown one a quarter, and some rows have none."""
    n = F.col("id")
    key = F.when(n % 12 < 4, "hot").when(n % 12 < 7, "unknown").when(n % 97 == 0, F.lit(None)).otherwise(F.concat(F.lit("c"), n % 500))
    rows = spark.range(24_000).select(key.alias("customer_id"), n.alias("order_id"))
    values = spark.range(450).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.col("id").alias("sk"))
    values = values.unionByName(spark.createDataFrame([("hot", -1)], values.schema))

    heavy = heavy_keys(rows, "customer_id", share=20, least=1000)
    assert {r[0] for r in heavy.collect()} == {"hot", "unknown"}
    found = look_up(rows, values, "customer_id", heavy)
    assert_same_rows(found.toPandas(), rows.join(values, "customer_id", "left").toPandas())

    def largest(df):
        return df.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count")).first()[0]

    assert largest(rows.join(values, "customer_id", "left")) > 8000
    assert largest(found) < 24_000 / 8 * 1.3
    assert heavy_keys(rows, "customer_id").count() == 0
