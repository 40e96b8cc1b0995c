"""Blocked tables keep their published version; the others move on."""

from __future__ import annotations

from clientele.plans.publication import BUILT_FROM, Publications, blocked_tables, publish_build
from clientele.sources.tables import list_children


def test_a_broken_rule_blocks_what_is_built_from_it():
    none = dict.fromkeys(BUILT_FROM, 0)
    assert blocked_tables(none) == set()
    assert blocked_tables({**none, "clean_campaigns": 1}) == {"clean_campaigns", "campaign_facts", "customer_profile"}
    assert blocked_tables({**none, "customer_profile": 2}) == {"customer_profile"}


def test_blocked_tables_stay_as_they_were(spark, odd, tmp_path):
    root = str(tmp_path / "shop")
    publish_build(spark, odd, root, tested=False)
    publications = Publications(spark, root)
    first = publications.paths()
    assert set(first) == set(BUILT_FROM)
    build = f"{root}/builds/{list_children(spark, f'{root}/builds')[0]}"
    assert set(list_children(spark, f"{build}/tables")) == {
        "customer_dimension", "order_facts", "payment_facts", "campaign_facts"
    }  # all others are published from where the build stored them, not copied

    report = {r.table_name: r for r in publish_build(spark, odd, root).collect()}
    second = publications.paths()
    assert set(report) == set(BUILT_FROM)
    for name, row in report.items():
        assert (second[name] == first[name]) == (row.status == "BLOCKED")
        assert row.published_rows == publications.read(name).count()
    assert report["clean_products"].status == "PUBLISHED"
    repeated = {}
    for row in publications.read("clean_customers").collect():
        repeated[row.email] = repeated.get(row.email, 0) + 1
    assert report["clean_customers"].blocking_failures >= sum(n > 1 for n in repeated.values())


def test_a_table_blocked_from_the_start_has_no_rows(spark, odd, tmp_path):
    root = str(tmp_path / "shop")
    report = publish_build(spark, odd, root).collect()
    blocked = [r for r in report if r.status == "BLOCKED"]
    assert blocked and all(r.published_rows == 0 for r in blocked)
    assert all(Publications(spark, root).read(r.table_name) is None for r in blocked)
