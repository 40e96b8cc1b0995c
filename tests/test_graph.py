"""Identity components against a union-find over the same edges."""

from __future__ import annotations

import random

from clientele.operators import graph


def _union_find(customers, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in customers:
        find(("c", c))
    for c, a in edges:
        ra, rb = find(("c", c)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for c in customers:
        groups.setdefault(find(("c", c)), []).append(c)
    out = {}
    for members in groups.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        c = rng.choice([f"c{rng.randint(0, 80):03d}", None, ""])
        a = rng.choice([f"a{rng.randint(0, 60):03d}", None])
        rows.append((f"e{i}", c, a))
    rows += [("x1", "c900", "chain1"), ("x2", "c901", "chain1"), ("x3", "c901", "chain2"), ("x4", "c902", "chain2")]
    events = spark.createDataFrame(rows, "event_id string, customer_id string, anonymous_id string")
    got = {r.customer_id: (r.component_id, r.component_size) for r in graph.identity_components(events).collect()}
    customers = {c for _, c, _ in rows if c}
    edges = {(c, a) for _, c, a in rows if c and a}
    assert got == _union_find(customers, edges)
    assert got["c902"] == ("c900", 3)
