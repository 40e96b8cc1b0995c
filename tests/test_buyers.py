"""Exact values at given places, without sorting, against a sorted list."""

from __future__ import annotations

import random

from clientele.operators.buyers import smallest_values


def test_smallest_values_equal_a_sorted_list(spark):
    rng = random.Random(4)
    rows = [(rng.choice([rng.randint(-9, 9), rng.randint(-(10**13), 10**13)]), rng.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "wide long, narrow long")
    places = [1, 2, 100, 250, 499, 500]
    found = smallest_values(df, ["wide", "narrow"], places)
    for i, name in enumerate(("wide", "narrow")):
        assert found[name] == [sorted(row[i] for row in rows)[place - 1] for place in places]
    assert smallest_values(df.limit(0), ["wide"], []) == {"wide": []}
