"""Connected components of an edge table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest reachable id) of every id in ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links don't matter, rows with a null are ignored. Every round takes
    the smallest label among neighbours and then the label's own label, so
    stars finish in two rounds and chains in a logarithmic number. Labels are
    checkpointed each round. A vertex with very many links is aggregated
    before the shuffle, and its join reads two plain shuffles, which adaptive
    execution can split.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    forward = edges.where(a < b).select(a.alias("src"), b.alias("dst"))
    backward = edges.where(a > b).select(b.alias("src"), a.alias("dst"))
    links = forward.union(backward)
    links = links.union(links.select("dst", "src")).distinct().checkpoint()
    labels = links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("_least"))
    labels = labels.select("id", F.least("id", "_least").alias("component")).checkpoint()
    while True:
        near = (
            links.join(labels.withColumnRenamed("id", "dst"), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("component").alias("_near"))
        )
        moved = labels.join(near, "id").select(
            "id", F.least("component", "_near").alias("_label"), F.col("component").alias("_before")
        )
        jumps = labels.select(F.col("id").alias("_label"), F.col("component").alias("_jump"))
        updated = (
            moved.join(jumps, "_label")
            .select("id", F.least("_label", "_jump").alias("component"), "_before")
            .checkpoint()
        )
        changed = updated.where(F.col("component") != F.col("_before")).limit(1).count()
        labels = updated.select("id", "component")
        if not changed:
            return labels
