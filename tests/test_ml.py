"""Model laws: repeatable, consistent and sensible on the test tables."""

from __future__ import annotations

import numpy as np

from clientele.operators import ml
from clientele.operators.features import FRAUD_NORMS, SEGMENTATION_NORMS
from clientele.plans.build import CustomerBuild
from clientele.sources.segments import segment_catalog


def test_isolation_forest_is_repeatable_and_ranks_risky_customers_higher(spark, sf001):
    feats = CustomerBuild(spark, sf001).fraud_features.cache()
    a = {r.customer_id: r.anomaly_score for r in ml.isolation_forest_scores(feats, FRAUD_NORMS).collect()}
    b = {r.customer_id: r.anomaly_score for r in ml.isolation_forest_scores(feats, FRAUD_NORMS).collect()}
    assert a == b and len(a) == feats.count()
    assert all(0.0 < s <= 1.0 for s in a.values())
    tiers = {r.customer_id: r.risk_tier for r in feats.select("customer_id", "risk_tier").collect()}
    high = [a[c] for c, t in tiers.items() if t == "HIGH"]
    normal = [a[c] for c, t in tiers.items() if t == "NORMAL"]
    if high and normal:
        assert np.mean(high) > np.mean(normal)
    rows = feats.select("customer_id", *FRAUD_NORMS).collect()
    by_features = {}
    for r in rows:
        by_features.setdefault(tuple(r[1:]), set()).add(a[r.customer_id])
    assert all(len(scores) == 1 for scores in by_features.values())
    feats.unpersist()


def test_segments_follow_nearest_centre_and_use_each_name_once(spark, sf001):
    feats = CustomerBuild(spark, sf001).segmentation_features.cache()
    seg = ml.segment_customers(feats, segment_catalog(spark)).cache()
    assert seg.count() == feats.count()
    names = seg.select("cluster_id", "segment_name").distinct().collect()
    assert len({r.cluster_id for r in names}) == len({r.segment_name for r in names}) == len(names) == 6
    pdf = seg.select("cluster_id", *SEGMENTATION_NORMS).toPandas()
    x = pdf[SEGMENTATION_NORMS].to_numpy(dtype=float)
    centres = {c: x[pdf.cluster_id.to_numpy() == c].mean(axis=0) for c in sorted(pdf.cluster_id.unique())}
    ids = np.array(list(centres))
    dist = np.stack([np.linalg.norm(x - centres[c], axis=1) for c in ids], axis=1)
    own = dist[np.arange(len(x)), np.searchsorted(ids, pdf.cluster_id.to_numpy())]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    seg.unpersist()
    feats.unpersist()


def test_cluster_naming_prefers_fitting_ranges():
    catalog = [
        {"segment_id": 0, "segment_name": "top", "value_score_min": 75, "value_score_max": 100, "churn_risk_max": 30},
        {"segment_id": 1, "segment_name": "risk", "value_score_min": 10, "value_score_max": 40, "churn_risk_max": 90},
    ]
    stats = [{"cluster_id": 0, "avg_value": 20.0, "avg_churn": 80.0}, {"cluster_id": 1, "avg_value": 90.0, "avg_churn": 10.0}]
    assert ml.name_clusters(stats, catalog) == {0: "risk", 1: "top"}
