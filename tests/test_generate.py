"""Synthetic feeds: sized like the given ones, typed as declared, and valid for cleaning."""

from __future__ import annotations

import os
import tempfile

from clientele.operators import cleaning
from clientele.sources.generate import generate_like
from clientele.sources.raw import RAW_TABLES, RawTables, raw_schema


def test_generated_feeds_match_sizes_and_schemas(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="gen-")
    counts = {r.table_name: r.row_count for r in generate_like(spark, src, out).collect()}
    given = RawTables(spark, src)
    assert counts == {name: given.table(name).count() for name in RAW_TABLES}
    generated = RawTables(spark, out)
    for name in RAW_TABLES:
        assert generated.table(name).schema == raw_schema(name)
    assert cleaning.clean_customers(generated.customers).count() == counts["raw_customers"]
    assert cleaning.clean_orders(generated.orders).count() == counts["raw_orders"]
    assert cleaning.clean_transactions(generated.transactions).count() == counts["raw_transactions"]
