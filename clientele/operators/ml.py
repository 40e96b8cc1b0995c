"""Models on the feature tables: customer segments and payment anomaly scores.

Segmentation is MLlib k-means, which is distributed. The isolation forest is
not in MLlib; it is built from Spark pieces whose sizes do not grow with the
data: a hash-selected subsample of at most ``trees * sample_size`` rows is
split into one group per tree (``applyInPandas`` fits one small tree per
group), the fitted nodes (at most ``trees * (2 * sample_size - 1)`` rows) are
broadcast, and every customer is scored with ``mapInPandas`` in Arrow batches.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.features import SEGMENTATION_NORMS

_EULER = 0.5772156649015329


# Customer segments


def _segment_cost(value: float, churn: float, seg) -> float:
    """How far a cluster's mean scores fall outside a segment's value range and churn ceiling."""
    lo, hi, churn_max = seg["value_score_min"], seg["value_score_max"], seg["churn_risk_max"]
    dv = max(lo - value, 0.0, value - hi)
    dc = max(churn - churn_max, 0.0)
    return dv + dc


def name_clusters(cluster_stats: list[dict], catalog: list[dict]) -> dict[int, str]:
    """Give each cluster a distinct segment name, minimising the total distance of the
    clusters' mean value and churn scores to the segments' ranges (exhaustive over
    the at most 6! assignments; ties go to the lower segment id)."""
    clusters = sorted(cluster_stats, key=lambda r: r["cluster_id"])
    segs = sorted(catalog, key=lambda s: s["segment_id"])
    best, best_cost = None, math.inf
    for perm in itertools.permutations(range(len(segs)), len(clusters)):
        cost = sum(
            _segment_cost(c["avg_value"] or 0.0, c["avg_churn"] or 0.0, segs[j])
            for c, j in zip(clusters, perm)
        )
        if cost < best_cost - 1e-12:
            best, best_cost = perm, cost
    return {c["cluster_id"]: segs[j]["segment_name"] for c, j in zip(clusters, best or ())}


def segment_customers(
    features: DataFrame,
    catalog: DataFrame,
    k: int = 6,
    seed: int = 42,
    columns: Sequence[str] = SEGMENTATION_NORMS,
) -> DataFrame:
    """Cluster active customers with k-means on the scaled features and name each cluster.

    Only the k cluster means and the six catalog rows reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = features.sparkSession
    vec = VectorAssembler(inputCols=list(columns), outputCol="_features").transform(
        features.na.fill(0.0, subset=list(columns))
    )
    model = KMeans(
        k=k, seed=seed, maxIter=200, tol=1e-9, featuresCol="_features", predictionCol="cluster_id"
    ).fit(vec)
    assigned = model.transform(vec).withColumn("cluster_id", F.col("cluster_id").cast("int"))
    stats = (
        assigned.groupBy("cluster_id")
        .agg(
            F.avg("customer_value_score").alias("avg_value"),
            F.avg("churn_risk_score").alias("avg_churn"),
        )
        .collect()
    )
    names = name_clusters([r.asDict() for r in stats], [r.asDict() for r in catalog.collect()])
    lookup = spark.createDataFrame(
        [(int(cid), name) for cid, name in names.items()], "cluster_id int, segment_name string"
    )
    return assigned.drop("_features").join(F.broadcast(lookup), "cluster_id", "left")


# Isolation forest


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + _EULER) - 2.0 * (n - 1) / n


NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, size long, leaf boolean"
)


def _fit_tree(pdf: pd.DataFrame, columns: list[str], seed: int, height_limit: int) -> pd.DataFrame:
    tree = int(pdf["_tree"].iloc[0])
    rng = np.random.default_rng([seed, tree])
    x = pdf[columns].to_numpy(dtype=float)
    rows = []

    def grow(idx: np.ndarray, depth: int) -> int:
        node = len(rows)
        rows.append(None)
        sub = x[idx]
        if depth >= height_limit or len(idx) <= 1:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), True)
            return node
        spans = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spans > 0)
        if usable.size == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), True)
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(sub[:, f].min(), sub[:, f].max()))
        go_left = sub[:, f] < t
        left = grow(idx[go_left], depth + 1)
        right = grow(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, t, left, right, len(idx), False)
        return node

    grow(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "leaf"])


def _uniform(seed: int, *cols) -> F.Column:
    """A deterministic pseudo-uniform value in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def isolation_forest_scores(
    features: DataFrame,
    columns: Sequence[str],
    key: str = "customer_id",
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Anomaly score in (0, 1] per row of ``features``; higher means easier to isolate.

    Same seed and input give the same scores, and identical feature rows get
    identical scores, because sampling is by key hash and scoring is a pure
    function of the feature values.
    """
    spark = features.sparkSession
    cols = list(columns)
    data = features.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    n = data.count()
    if n == 0:
        return spark.createDataFrame([], f"{key} string, anomaly_score double")
    psi = min(sample_size, n)
    pool = min(n, trees * psi)
    pick_pool = min(1.0, pool / n)
    pick_tree = min(1.0, psi / pool)
    height = max(1, math.ceil(math.log2(psi)))
    sample = (
        data.where(_uniform(seed, F.col(key)) < pick_pool)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"))
        .where(_uniform(seed + 1, F.col(key), F.col("_tree")) < pick_tree)
    )
    nodes = (
        sample.groupBy("_tree")
        .applyInPandas(lambda pdf: _fit_tree(pdf, cols, seed, height), NODE_SCHEMA)
        .toPandas()
    )
    forest = {}
    for t, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        forest[int(t)] = (
            g["feature"].to_numpy(),
            g["threshold"].to_numpy(),
            g["left"].to_numpy(),
            g["right"].to_numpy(),
            np.array([average_path(s) for s in g["size"].to_numpy()]),
            g["leaf"].to_numpy(),
        )
    model = spark.sparkContext.broadcast(forest)
    norm = average_path(psi)

    def score(batches):
        f = model.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for feat, thr, left, right, adj, leaf in f.values():
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = ~leaf[node]
                while active.any():
                    i = np.flatnonzero(active)
                    go_left = x[i, feat[node[i]]] < thr[node[i]]
                    node[i] = np.where(go_left, left[node[i]], right[node[i]])
                    depth[i] += 1
                    active = ~leaf[node]
                total += depth + adj[node]
            mean_path = total / max(len(f), 1)
            s = np.power(2.0, -mean_path / norm) if norm > 0 else np.ones(len(x))
            yield pd.DataFrame({key: pdf[key], "anomaly_score": s})

    return data.mapInPandas(score, f"{key} string, anomaly_score double")
