"""Identity graph: customers linked through shared anonymous browser ids.

Connected components by iterative minimum-label propagation over the
bipartite customer-browser graph, all as DataFrame joins and aggregates. Each
round moves every customer's label to the smallest label reachable through
one shared browser, then shortcuts it to its label's own label (labels are
customer ids of the same component), which halves long chains every round.
Rounds stop when no label changes. Labels are checkpointed to the
session's checkpoint folder every round, which keeps the plan short and lets
a lost executor resume from the last round instead of from the clickstream.
Hot browsers (one id shared by very many customers) are handled by the
partial aggregation of the per-browser minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct (customer_id, anonymous_id) pairs seen on the same event."""
    return (
        events.where(
            F.col("customer_id").isNotNull()
            & (F.col("customer_id") != "")
            & F.col("anonymous_id").isNotNull()
        )
        .select("customer_id", "anonymous_id")
        .distinct()
    )


def connected_customers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``label`` = the smallest customer id of each customer's component.

    ``vertices`` has ``customer_id``; ``edges`` has ``customer_id`` and
    ``anonymous_id``.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = vertices.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    while True:
        browser_min = (
            edges.join(labels, "customer_id")
            .groupBy("anonymous_id")
            .agg(F.min("label").alias("browser_label"))
        )
        reached = (
            edges.join(browser_min, "anonymous_id")
            .groupBy("customer_id")
            .agg(F.min("browser_label").alias("reached"))
        )
        propagated = labels.join(reached, "customer_id", "left").select(
            "customer_id",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label"),
        )
        jumps = propagated.select(F.col("customer_id").alias("label"), F.col("label").alias("_jump"))
        updated = (
            propagated.join(jumps, "label", "left")
            .select(
                "customer_id",
                F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
                "_old",
            )
            .withColumn("_moved", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint()
        )
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels


def identity_components(events: DataFrame) -> DataFrame:
    """One row per known customer id: its component (smallest customer id) and component size."""
    customers = (
        events.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
        .select("customer_id")
        .distinct()
    )
    labels = connected_customers(customers, identity_edges(events))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("component_id"), "component_size"
    )
