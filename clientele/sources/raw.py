"""Raw feed schemas and typed scans.

The seven landing tables are flat, every column nullable, no key enforced,
and each ends with the landing file path and the load time. Scans always pass
the declared schema so Spark neither infers nor widens types, and Parquet scans
get column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LOAD_COLUMNS = "_source_file string, _loaded_at timestamp_ntz"

#: Declared columns of each raw feed, before the two load columns.
RAW_COLUMNS: dict[str, str] = {
    "raw_customers": (
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "date_of_birth date, gender string, signup_date date, acquisition_channel string, "
        "region string, city string, state string, postal_code string, country string, "
        "loyalty_tier string, is_active boolean"
    ),
    "raw_orders": (
        "order_id string, customer_id string, order_date timestamp_ntz, order_status string, "
        "total_amount decimal(12,2), discount_amount decimal(12,2), tax_amount decimal(12,2), "
        "shipping_amount decimal(12,2), payment_method string, channel string, promo_code string, "
        "shipping_address_city string, shipping_address_state string, "
        "shipping_address_country string"
    ),
    "raw_order_items": (
        "order_item_id string, order_id string, product_id string, quantity int, "
        "unit_price decimal(10,2), discount_amount decimal(10,2), line_total decimal(12,2), "
        "category string"
    ),
    "raw_transactions": (
        "transaction_id string, order_id string, customer_id string, "
        "transaction_date timestamp_ntz, amount decimal(12,2), currency string, "
        "payment_method string, card_bin string, payment_status string, failure_reason string, "
        "device_id string, device_type string, ip_address string, geo_country string, "
        "geo_city string, merchant_category string, is_international boolean"
    ),
    "raw_clickstream": (
        "event_id string, session_id string, customer_id string, anonymous_id string, "
        "event_timestamp timestamp_ntz, event_type string, page_url string, product_id string, "
        "category string, search_term string, device_type string, channel string, "
        "referrer string, dwell_time_seconds int"
    ),
    "raw_campaigns": (
        "campaign_response_id string, customer_id string, campaign_id string, "
        "campaign_name string, campaign_type string, sent_at timestamp_ntz, "
        "opened_at timestamp_ntz, clicked_at timestamp_ntz, converted_at timestamp_ntz, "
        "unsubscribed_at timestamp_ntz, conversion_amount decimal(12,2)"
    ),
    "raw_products": (
        "product_id string, product_name string, category string, subcategory string, "
        "brand string, base_price decimal(10,2), cost_price decimal(10,2), price_band string, "
        "is_active boolean, created_at timestamp_ntz"
    ),
}

RAW_TABLES = tuple(sorted(RAW_COLUMNS))

#: The key column of each raw feed.
RAW_KEYS: dict[str, str] = {
    "raw_customers": "customer_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
    "raw_transactions": "transaction_id",
    "raw_clickstream": "event_id",
    "raw_campaigns": "campaign_response_id",
    "raw_products": "product_id",
}

SNAPSHOT_COLUMNS = (
    "customer_id string, email string, first_name string, last_name string, "
    "loyalty_tier string, loyalty_tier_rank int, is_active boolean, acquisition_channel string, "
    "region string, city string, state string, country string, tenure_band string, "
    "signup_date date, valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string"
)


def column_names(name: str) -> list[str]:
    """Declared column names of a raw feed, without load columns (no session needed)."""
    return [part.strip().split(" ", 1)[0] for part in RAW_COLUMNS[name].split(", ")]


def raw_schema(name: str) -> StructType:
    """The declared schema of a raw feed, load columns included."""
    return StructType.fromDDL(f"{RAW_COLUMNS[name]}, {LOAD_COLUMNS}")


def feed_schema(name: str) -> StructType:
    """The schema of a landing file: the declared columns without load metadata."""
    return StructType.fromDDL(RAW_COLUMNS[name])


def table_path(base_dir: str, name: str) -> str:
    """Tables are stored one Parquet dataset per name: ``<base>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Typed scan of one of the seven raw feeds."""
    return read_parquet(spark, table_path(base_dir, name), raw_schema(name))


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored customer history."""
    return read_parquet(spark, table_path(base_dir, "customer_snapshots"), SNAPSHOT_COLUMNS)


class RawTables:
    """Lazy typed scans of the raw feeds under one folder.

    Attribute access returns a fresh ``DataFrame`` per call, so each plan gets
    its own pruned and pushed-down scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, short: str) -> DataFrame:
        name = f"raw_{short}"
        if name not in RAW_COLUMNS:
            raise AttributeError(short)
        return read_raw(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)

    def snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.base_dir)
