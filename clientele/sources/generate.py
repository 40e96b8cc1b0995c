"""Synthetic raw feeds for load tests, generated from row numbers.

Every column is a pure function of the row number and a seed (``xxhash64``
plus modular arithmetic), so generation is embarrassingly parallel: each task
builds its own slice of ``spark.range`` and nothing is shuffled. Uniform
integers include both ends, as load-test specifications usually state them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.raw import RAW_TABLES, RawTables, raw_schema, table_path

START = datetime(2025, 1, 1)
SECONDS_PER_YEAR = 365 * 24 * 3600

TIERS = ["bronze", "silver", "gold", "platinum"]
CHANNELS = ["organic", "paid_search", "referral", "social", "email", "direct"]
REGIONS = ["NORTH", "SOUTH", "EAST", "WEST"]
STATUSES = ["delivered", "shipped", "confirmed", "pending", "cancelled", "returned"]
ORDER_CHANNELS = ["web", "mobile_app", "in_store"]
METHODS = ["credit_card", "debit_card", "paypal", "wallet", "bnpl"]
PAY_STATUSES = ["authorized", "authorized", "authorized", "failed", "refunded", "chargeback"]
DEVICES = ["mobile", "desktop", "tablet"]
EVENT_TYPES = ["page_view", "product_view", "add_to_cart", "purchase", "search", "checkout_start"]
CAMPAIGN_TYPES = ["email", "push", "sms", "display", "paid_social"]
CATEGORIES = ["electronics", "apparel", "home", "sports", "beauty", "accessories"]
BANDS = ["budget", "mid", "premium", "luxury"]


def uniform_int(seed: int, salt: str, lo: int, hi: int, id_col: str = "id") -> Column:
    """Deterministic integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col(id_col)), F.lit(hi - lo + 1))).cast(
        "long"
    )


def pick(values: list[str], seed: int, salt: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (uniform_int(seed, salt, 1, len(values))).cast("int"))


def key(prefix: str, col: Column | str, width: int = 10) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    digits = c.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")))


def money(seed: int, salt: str, lo_cents: int, hi_cents: int, scale: str = "decimal(12,2)") -> Column:
    return (uniform_int(seed, salt, lo_cents, hi_cents) / 100).cast(scale)


def year_time(seed: int, salt: str) -> Column:
    return F.timestamp_add(
        "SECOND", uniform_int(seed, salt, 0, SECONDS_PER_YEAR - 1), F.expr("TIMESTAMP_NTZ '2025-01-01 00:00:00'")
    )


def _load_cols(name: str, ts: Column) -> list[Column]:
    return [
        F.concat(F.lit(f"generated/{name}/"), F.date_format(ts, "yyyy-MM-dd"), F.lit("/part.csv")).alias(
            "_source_file"
        ),
        F.timestamp_add("HOUR", F.lit(6), ts).alias("_loaded_at"),
    ]


def generate_raw(spark: SparkSession, counts: dict[str, int], seed: int = 7) -> dict[str, DataFrame]:
    """The seven raw feeds with the given row counts."""
    n_cust = max(1, counts["raw_customers"])
    n_orders = max(1, counts["raw_orders"])
    n_prod = max(1, counts["raw_products"])
    s = seed
    cust_ref = key("C", uniform_int(s, "oc", 1, n_cust))
    out: dict[str, DataFrame] = {}

    r = spark.range(1, counts["raw_customers"] + 1)
    signup = F.date_add(F.lit(datetime(2020, 1, 1).date()), uniform_int(s, "su", 0, 2190).cast("int"))
    out["raw_customers"] = r.select(
        key("C", "id").alias("customer_id"),
        F.concat(F.lit("first"), F.col("id").cast("string")).alias("first_name"),
        F.concat(F.lit("last"), F.col("id").cast("string")).alias("last_name"),
        F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("555-"), F.lpad(F.pmod("id", F.lit(10000)).cast("string"), 4, "0")).alias("phone"),
        F.date_add(F.lit(datetime(1950, 1, 1).date()), uniform_int(s, "dob", 0, 20000).cast("int")).alias(
            "date_of_birth"
        ),
        pick(["female", "male", "other"], s, "g").alias("gender"),
        signup.alias("signup_date"),
        pick(CHANNELS, s, "ac").alias("acquisition_channel"),
        pick(REGIONS, s, "rg").alias("region"),
        F.concat(F.lit("city "), F.pmod("id", F.lit(97)).cast("string")).alias("city"),
        F.concat(F.lit("S"), F.pmod("id", F.lit(50)).cast("string")).alias("state"),
        F.lpad(F.pmod("id", F.lit(99999)).cast("string"), 5, "0").alias("postal_code"),
        F.lit("US").alias("country"),
        pick(TIERS, s, "t").alias("loyalty_tier"),
        (F.pmod("id", F.lit(19)) != 0).alias("is_active"),
        *_load_cols("customers", F.to_timestamp_ntz(F.concat(signup.cast("string"), F.lit(" 00:00:00")))),
    )

    r = spark.range(1, counts["raw_orders"] + 1)
    t = year_time(s, "od")
    out["raw_orders"] = r.select(
        key("O", "id").alias("order_id"),
        cust_ref.alias("customer_id"),
        t.alias("order_date"),
        pick(STATUSES, s, "os").alias("order_status"),
        money(s, "ta", 500, 50000).alias("total_amount"),
        money(s, "da", 0, 2000).alias("discount_amount"),
        money(s, "tx", 0, 3000).alias("tax_amount"),
        money(s, "sh", 0, 1500).alias("shipping_amount"),
        pick(METHODS, s, "pm").alias("payment_method"),
        pick(ORDER_CHANNELS, s, "ch").alias("channel"),
        F.when(F.pmod("id", F.lit(10)) == 0, F.lit("SAVE10")).alias("promo_code"),
        F.lit("Springfield").alias("shipping_address_city"),
        F.lit("IL").alias("shipping_address_state"),
        F.lit("US").alias("shipping_address_country"),
        *_load_cols("orders", t),
    )

    r = spark.range(1, counts["raw_order_items"] + 1)
    order_no = uniform_int(s, "io", 1, n_orders)
    t = year_time(s, "it")
    out["raw_order_items"] = r.select(
        F.concat(key("O", order_no), F.lit("-"), F.col("id").cast("string")).alias("order_item_id"),
        key("O", order_no).alias("order_id"),
        key("P", uniform_int(s, "ip", 1, n_prod), 6).alias("product_id"),
        uniform_int(s, "q", 1, 5).cast("int").alias("quantity"),
        money(s, "up", 100, 30000, "decimal(10,2)").alias("unit_price"),
        money(s, "id", 0, 500, "decimal(10,2)").alias("discount_amount"),
        money(s, "lt", 100, 150000).alias("line_total"),
        pick(CATEGORIES, s, "ic").alias("category"),
        *_load_cols("order_items", t),
    )

    r = spark.range(1, counts["raw_transactions"] + 1)
    t = year_time(s, "tt")
    out["raw_transactions"] = r.select(
        key("T", "id").alias("transaction_id"),
        key("O", uniform_int(s, "to", 1, n_orders)).alias("order_id"),
        cust_ref.alias("customer_id"),
        t.alias("transaction_date"),
        money(s, "am", 100, 60000).alias("amount"),
        F.lit("USD").alias("currency"),
        pick(METHODS, s, "tm").alias("payment_method"),
        F.lpad(uniform_int(s, "bin", 400000, 499999).cast("string"), 6, "0").alias("card_bin"),
        pick(PAY_STATUSES, s, "ps").alias("payment_status"),
        F.lit(None).cast("string").alias("failure_reason"),
        F.concat(F.lit("dev-"), uniform_int(s, "dv", 1, n_cust * 2).cast("string")).alias("device_id"),
        pick(DEVICES, s, "dt").alias("device_type"),
        F.lit("10.0.0.1").alias("ip_address"),
        pick(["US", "CA", "GB", "DE", "FR"], s, "gc").alias("geo_country"),
        pick(["Springfield", "Toronto", "London", "Berlin", "Paris"], s, "gy").alias("geo_city"),
        pick(["retail", "digital", "travel"], s, "mc").alias("merchant_category"),
        (uniform_int(s, "intl", 0, 9) == 0).alias("is_international"),
        *_load_cols("transactions", t),
    )

    r = spark.range(1, counts["raw_clickstream"] + 1)
    t = year_time(s, "et")
    etype = pick(EVENT_TYPES, s, "ty")
    out["raw_clickstream"] = r.select(
        key("E", "id", 12).alias("event_id"),
        key("S", F.floor(F.col("id") / 10), 10).alias("session_id"),
        F.when(uniform_int(s, "anon", 0, 4) != 0, cust_ref).alias("customer_id"),
        key("A", uniform_int(s, "aid", 1, n_cust * 3)).alias("anonymous_id"),
        t.alias("event_timestamp"),
        etype.alias("event_type"),
        F.concat(F.lit("/p/"), F.col("id").cast("string")).alias("page_url"),
        key("P", uniform_int(s, "ep", 1, n_prod), 6).alias("product_id"),
        F.when(etype.isin("product_view", "add_to_cart"), pick(CATEGORIES, s, "ec")).alias("category"),
        F.when(etype == "search", F.lit("shoes")).alias("search_term"),
        pick(DEVICES, s, "ed").alias("device_type"),
        pick(ORDER_CHANNELS, s, "ech").alias("channel"),
        F.lit(None).cast("string").alias("referrer"),
        uniform_int(s, "dw", 0, 300).cast("int").alias("dwell_time_seconds"),
        *_load_cols("clickstream", t),
    )

    r = spark.range(1, counts["raw_campaigns"] + 1)
    t = year_time(s, "ct")

    def later(salt: str, every: int) -> Column:
        return F.when(
            uniform_int(s, salt, 0, every - 1) == 0, F.timestamp_add("SECOND", uniform_int(s, salt + "x", 60, 200000), t)
        )

    out["raw_campaigns"] = r.select(
        key("R", "id").alias("campaign_response_id"),
        cust_ref.alias("customer_id"),
        key("CMP-", uniform_int(s, "cid", 1, 200), 4).alias("campaign_id"),
        F.concat(F.lit("Campaign "), uniform_int(s, "cid", 1, 200).cast("string")).alias("campaign_name"),
        pick(CAMPAIGN_TYPES, s, "cty").alias("campaign_type"),
        t.alias("sent_at"),
        later("op", 2).alias("opened_at"),
        later("cl", 5).alias("clicked_at"),
        later("cv", 20).alias("converted_at"),
        later("un", 50).alias("unsubscribed_at"),
        money(s, "ca", 0, 30000).alias("conversion_amount"),
        *_load_cols("campaigns", t),
    )

    r = spark.range(1, counts["raw_products"] + 1)
    t = year_time(s, "pt")
    out["raw_products"] = r.select(
        key("P", "id", 6).alias("product_id"),
        F.concat(F.lit("product "), F.col("id").cast("string")).alias("product_name"),
        pick(CATEGORIES, s, "pc").alias("category"),
        F.lit("general").alias("subcategory"),
        F.concat(F.lit("brand "), F.pmod("id", F.lit(40)).cast("string")).alias("brand"),
        money(s, "bp", 500, 50000, "decimal(10,2)").alias("base_price"),
        money(s, "cp", 200, 20000, "decimal(10,2)").alias("cost_price"),
        pick(BANDS, s, "pb").alias("price_band"),
        (uniform_int(s, "pa", 0, 9) != 0).alias("is_active"),
        t.alias("created_at"),
        *_load_cols("products", t),
    )
    return {name: df.select([F.col(f.name).cast(f.dataType) for f in raw_schema(name)]) for name, df in out.items()}


def generate_like(spark: SparkSession, data_dir: str, out_dir: str, scale: float = 1.0, seed: int = 7) -> DataFrame:
    """Generate raw feeds ``scale`` times the size of those under ``data_dir`` into ``out_dir``.

    Returns the written row count per table. The input sizes come from one
    count per feed; only those seven numbers reach the driver.
    """
    raw = RawTables(spark, data_dir)
    counts = {}
    for name in RAW_TABLES:
        counts[name] = int(raw.table(name).count() * scale)
    parts = []
    for name, df in generate_raw(spark, counts, seed).items():
        df.write.mode("overwrite").parquet(table_path(out_dir, name))
        parts.append(
            spark.read.parquet(table_path(out_dir, name))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("table_name")
