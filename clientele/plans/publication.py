"""Publishing a build: readers see a new table only if its rules, and those of all it is built from, hold.

Every build writes its tables to a folder of its own, which no reader looks at.
What readers see is named by a small versioned list of table paths. It is
replaced in one commit after the tests, so nothing is copied, a run that dies
early changes nothing, and a blocked table keeps its last published version.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.quality import ACCEPTED_VALUES, check_unique
from clientele.plans.build import CustomerBuild
from clientele.sources.tables import VersionedTable

#: Published tables, each after the tables that it is built from.
BUILT_FROM: dict[str, tuple[str, ...]] = {
    "clean_customers": (),
    "clean_orders": (),
    "clean_order_items": (),
    "clean_products": (),
    "clean_transactions": (),
    "clean_clickstream": (),
    "clean_campaigns": (),
    "customer_dimension": ("clean_customers",),
    "order_facts": ("clean_orders", "customer_dimension"),
    "payment_facts": ("clean_transactions", "customer_dimension"),
    "campaign_facts": ("clean_campaigns", "customer_dimension"),
    "customer_profile": (
        "customer_dimension", "clean_orders", "clean_order_items", "clean_transactions", "clean_clickstream",
        "clean_campaigns",
    ),
}

#: Published tables that a build stores as soon as it has computed them, and where. They aren't written again.
STORED_BY_BUILD: dict[str, str] = {
    "clean_customers": "stg_customers",
    "clean_orders": "stg_orders",
    "clean_order_items": "stg_order_items",
    "clean_products": "stg_products",
    "clean_transactions": "stg_transactions",
    "clean_clickstream": "stg_events",
    "clean_campaigns": "stg_campaigns",
    "customer_profile": "fct_customer_value",
}


class Publications:
    """The version of each table that readers see, by the path where a build wrote it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.listed = VersionedTable(spark, f"{root}/published")

    def paths(self) -> dict[str, str]:
        current = self.listed.read()
        return {} if current is None else {row.table_name: row.path for row in current.collect()}

    def read(self, table: str) -> DataFrame | None:
        path = self.paths().get(table)
        return None if path is None else self.spark.read.parquet(path)

    def publish(self, paths: dict[str, str]) -> None:
        """Show readers the tables at ``paths``; all others stay as they are."""
        rows = sorted({**self.paths(), **paths}.items())
        if rows:
            self.listed.commit(self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1))


def _not_accepted(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(ACCEPTED_VALUES[column][1])


def _failing(df: DataFrame, *rules: Column) -> DataFrame:
    total = F.lit(0)
    for rule in rules:
        total = total + F.count_if(rule)
    return df.agg(total.cast("bigint").alias("failures"))


def blocking_failures(b: CustomerBuild) -> dict[str, int]:
    """Failing rows of each table's blocking rules, summed; a repeated e-mail counts once."""
    c = F.col
    counts = [
        ("clean_customers", _failing(b.customers, c("signup_date").isNull(), _not_accepted("loyalty_tier"))),
        ("clean_customers", _failing(check_unique(b.customers, "email"), F.lit(True))),
        ("clean_orders", _failing(b.orders, c("order_date").isNull(), _not_accepted("order_status"))),
        (
            "clean_transactions",
            _failing(b.transactions, c("transaction_date").isNull(), _not_accepted("payment_status")),
        ),
        ("clean_campaigns", _failing(b.campaigns, _not_accepted("campaign_type"))),
        ("customer_profile", _failing(b.order_measures, c("recency_days").isNull())),
        ("customer_profile", _failing(b.category_diversity, c("overall_discount_item_ratio").isNull())),
    ]
    rows = None
    for table, count in counts:
        one = count.select(F.lit(table).alias("table_name"), "failures")
        rows = one if rows is None else rows.unionByName(one)
    found = dict.fromkeys(BUILT_FROM, 0)
    for row in rows.collect():
        found[row.table_name] += row.failures
    return found


def blocked_tables(failures: dict[str, int]) -> set[str]:
    """Tables that break a rule or are built from one that is blocked."""
    blocked: set[str] = set()
    for table, sources in BUILT_FROM.items():
        if failures[table] or blocked.intersection(sources):
            blocked.add(table)
    return blocked


def publish_build(
    spark: SparkSession, raw_dir: str, root: str, as_of: datetime | None = None, tested: bool = True
) -> DataFrame:
    """Build every table from the raw feeds, test them and publish those that pass.

    Returns one row per table: its failures, whether this build's version was
    published and the rows that readers now see (0 if it never was published).
    ``tested=False`` publishes all, for a first version to start from.
    """
    build_dir = f"{root}/builds/{uuid.uuid4().hex}"
    b = CustomerBuild(spark, raw_dir, as_of, stage_dir=build_dir)
    tables = {
        "clean_customers": b.customers,
        "clean_orders": b.orders,
        "clean_order_items": b.order_items,
        "clean_products": b.products,
        "clean_transactions": b.transactions,
        "clean_clickstream": b.events,
        "clean_campaigns": b.campaigns,
        "customer_dimension": b.dimension,
        "order_facts": b.order_facts,
        "payment_facts": b.payment_facts,
        "campaign_facts": b.campaign_facts,
        "customer_profile": b.profile,
    }
    built = {name: f"{build_dir}/{STORED_BY_BUILD.get(name, f'tables/{name}')}" for name in tables}
    for name, df in tables.items():
        if name not in STORED_BY_BUILD:
            df.write.parquet(built[name])
    failures = blocking_failures(b) if tested else dict.fromkeys(BUILT_FROM, 0)
    blocked = blocked_tables(failures)
    publications = Publications(spark, root)
    publications.publish({name: path for name, path in built.items() if name not in blocked})
    seen = publications.paths()
    report = None
    for name in BUILT_FROM:
        rows = spark.read.parquet(seen[name]) if name in seen else spark.range(0)
        one = rows.agg(F.count(F.lit(1)).alias("published_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(failures[name]).cast("bigint").alias("blocking_failures"),
            F.lit("BLOCKED" if name in blocked else "PUBLISHED").alias("status"),
            "published_rows",
        )
        report = one if report is None else report.unionByName(one)
    return report
