"""Recommendations do not depend on how customers and products are dealt into blocks. All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

from clientele.operators.recommendations import recommend_products


def test_small_blocks_give_the_scores_of_all_pairs(spark):
    baskets = {f"o{i}": {f"p{(i * k) % 23:02d}" for k in range(1, 6)} for i in range(120)}
    buyer = {order: f"c{i % 17}" for i, order in enumerate(baskets)}
    returned, inactive = {"o5", "o40"}, {"p03", "p11"}
    orders = spark.createDataFrame([(o, buyer[o], o in returned) for o in baskets], "order_id string, customer_id string, is_cancelled_or_returned boolean")
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps for _ in range(2)], "order_id string, product_id string")
    products = spark.createDataFrame([(f"p{i:02d}", f"p{i:02d}" not in inactive) for i in range(23)], "product_id string, is_active boolean")

    valid = {o: ps for o, ps in baskets.items() if o not in returned}
    together = Counter((p, q) for ps in valid.values() for p in ps for q in ps if p != q)
    want = set()
    for customer in set(buyer.values()):
        bought = set().union(*(ps for o, ps in valid.items() if buyer[o] == customer))
        scores = Counter()
        for (p, q), n in together.items():
            if p in bought and q not in bought | inactive:
                scores[q] += n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4]
        want |= {(customer, rank, q, n) for rank, (q, n) in enumerate(best, 1)}
    assert want
    for purchases, pairs in ((1_000_000, 1_000_000), (40, 60)):
        found = recommend_products(orders, items, products, 4, purchases, pairs)
        assert {tuple(r) for r in found.collect()} == want
    assert not recommend_products(orders.limit(0), items, products).count()
