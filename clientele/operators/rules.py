"""The catalog of data-quality rules: what every table of a build must hold.

A table's rules name its unique columns, its columns without nulls, its labels
with a fixed list of values, and whether each of its customers must be known.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators.quality import ACCEPTED_VALUES, rule_counts


class TableRules(NamedTuple):
    """Column names, separated by spaces."""

    unique: str
    required: str = ""
    labels: str = ""
    known_customers: bool = False


#: Accepted values of every label.
LABELS: dict[str, list] = {
    **{column: values for column, (_, values, _) in ACCEPTED_VALUES.items()},
    "age_band": ["Gen Z (18-24)", "Millennial (25-34)", "Xennial (35-44)", "Gen X (45-54)", "Boomer+ (55+)"],
    "discount_sensitivity": ["high", "medium", "low", "none"],
    "email_engagement_tier": ["highly_engaged", "engaged", "low_engaged", "unengaged"],
    "engagement_level": ["converted", "clicked", "opened", "unsubscribed", "sent_only"],
    "identity_type": ["authenticated", "anonymous"],
    "loyalty_tier_rank": [1, 2, 3, 4],
    "price_segment": ["premium", "mid", "value", "budget"],
    "purchase_frequency_tier": ["very_frequent", "frequent", "occasional", "rare", "inactive"],
    "recommended_offer_type": [
        "discount_offer", "category_recommendation", "cart_recovery", "winback_offer", "loyalty_reward", "new_arrival",
    ],
    "risk_tier": ["HIGH", "MEDIUM", "LOW", "NORMAL"],
    "tenure_band": ["new", "developing", "established", "loyal"],
    "time_of_day": ["morning", "afternoon", "evening", "night"],
    "weekday_preference": ["weekday", "weekend"],
}

#: Labels that take the values of another one.
SAME_VALUES = {
    "preferred_channel": "channel",
    "preferred_device": "device_type",
    "recommended_channel": "campaign_type",
    "time_of_day_preference": "time_of_day",
}

#: Labels whose other values are a warning, not an error.
WARNINGS = {column for column, (_, _, severity) in ACCEPTED_VALUES.items() if severity == "warn"} | {
    "age_band", "preferred_channel", "preferred_device", "time_of_day_preference",
}

FLAGS = "high_risk_device_flag multiple_cards_flag geo_velocity_flag rapid_txn_flag has_chargeback_flag"

RULES: dict[str, TableRules] = {
    "raw_customers": TableRules("customer_id", "customer_id email signup_date", "loyalty_tier"),
    "raw_orders": TableRules("order_id", "order_id customer_id order_date", "order_status"),
    "raw_order_items": TableRules("order_item_id", "order_item_id order_id product_id"),
    "raw_transactions": TableRules("transaction_id", "transaction_id customer_id", "payment_status"),
    "raw_clickstream": TableRules("event_id", "event_id event_timestamp"),
    "raw_campaigns": TableRules("campaign_response_id", "campaign_response_id customer_id sent_at"),
    "raw_products": TableRules("product_id", "product_id product_name base_price"),
    "stg_customers": TableRules(
        "customer_id email", "customer_id email signup_date is_active", "loyalty_tier tenure_band acquisition_channel age_band"
    ),
    "stg_orders": TableRules(
        "order_id", "order_id customer_id order_date total_amount net_revenue", "order_status channel payment_method"
    ),
    "stg_order_items": TableRules(
        "order_item_id", "order_item_id order_id product_id quantity unit_price is_discounted", "category"
    ),
    "stg_products": TableRules("product_id", "product_id product_name base_price is_active", "category price_band"),
    "stg_transactions": TableRules(
        "transaction_id",
        "transaction_id customer_id transaction_date amount is_failed is_chargeback is_night_transaction is_international",
        "payment_status device_type",
    ),
    "stg_events": TableRules(
        "event_id", "event_id event_timestamp is_product_view is_add_to_cart is_purchase", "event_type identity_type time_of_day"
    ),
    "stg_campaigns": TableRules(
        "campaign_response_id",
        "campaign_response_id customer_id sent_at is_opened is_clicked is_converted",
        "campaign_type engagement_level",
    ),
    "int_customer_orders": TableRules(
        "customer_id",
        "customer_id total_orders total_revenue avg_order_value recency_days discount_ratio return_rate",
        "preferred_channel",
    ),
    "int_customer_transactions": TableRules(
        "customer_id",
        "customer_id total_transactions failed_txn_rate chargeback_rate refund_rate night_activity_ratio "
        "unique_cards_30d unique_devices_30d unique_countries_30d",
    ),
    "int_customer_fraud_signals": TableRules(
        "customer_id",
        f"customer_id fraud_signal_count risk_tier {FLAGS} high_failure_rate_flag high_night_activity_flag",
        "risk_tier",
    ),
    "int_session_features": TableRules(
        "customer_id",
        "customer_id total_sessions sessions_last_30d cart_abandon_rate cart_to_purchase_rate",
        "preferred_device time_of_day_preference weekday_preference",
    ),
    "int_product_affinity": TableRules(
        "customer_id",
        "customer_id top_category_1 top_category_1_score distinct_categories_purchased category_entropy "
        "overall_discount_item_ratio",
    ),
    "dim_customers": TableRules(
        "customer_sk customer_id email",
        "customer_sk customer_id email is_active loyalty_tier_rank",
        "loyalty_tier tenure_band age_band loyalty_tier_rank",
    ),
    "fct_orders": TableRules(
        "order_sk order_id",
        "order_sk order_id customer_id order_date total_amount net_revenue is_cancelled_or_returned is_discounted",
        "order_status channel",
        known_customers=True,
    ),
    "fct_transactions": TableRules(
        "transaction_sk transaction_id",
        "transaction_sk transaction_id customer_id transaction_date amount is_failed is_chargeback is_night_transaction "
        "is_high_value",
        "payment_status device_type",
        known_customers=True,
    ),
    "fct_campaigns": TableRules(
        "campaign_response_sk campaign_response_id",
        "campaign_response_sk campaign_response_id customer_id sent_at is_opened is_clicked is_converted",
        "campaign_type engagement_level",
        known_customers=True,
    ),
    "fct_customer_value": TableRules(
        "customer_id customer_sk",
        "customer_id customer_sk customer_value_score churn_risk_score personalization_score risk_tier fraud_signal_count "
        "recency_days total_orders total_revenue discount_ratio failed_txn_rate cart_abandon_rate email_open_rate "
        "email_click_rate",
        "risk_tier",
    ),
    "feat_customer_segmentation": TableRules(
        "customer_id customer_sk",
        "customer_id customer_sk recency_norm frequency_norm monetary_norm avg_order_value_norm email_engagement_norm "
        "session_activity_norm conversion_propensity_norm price_sensitivity_norm category_diversity_norm loyalty_norm "
        "feature_created_at",
        "risk_tier",
    ),
    "feat_fraud_behavior": TableRules(
        "customer_id customer_sk",
        f"customer_id customer_sk failed_txn_rate chargeback_rate fraud_signal_count risk_tier {FLAGS} "
        "failed_txn_rate_norm card_velocity_norm device_velocity_norm fraud_signal_norm feature_created_at",
        "risk_tier",
    ),
    "feat_personalization": TableRules(
        "customer_id customer_sk",
        "customer_id customer_sk recommended_channel recommended_offer_type recommended_send_time customer_value_score "
        "churn_risk_score personalization_score feature_created_at",
        "price_segment discount_sensitivity email_engagement_tier purchase_frequency_tier recommended_channel "
        "recommended_offer_type",
    ),
    "date_spine": TableRules("date_day", "date_day"),
}

#: Missing values that are a warning: a customer without an e-mail address is dropped, not wrong.
MISSING_WARNINGS = {("raw_customers", "email")}


def not_accepted(column: str) -> Column:
    """True for a value outside the label's list; nulls pass."""
    values = LABELS[SAME_VALUES.get(column, column)]
    return F.col(column).isNotNull() & ~F.col(column).isin(values)


def repeated_values(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """For every column that must be unique, the number of values that occur more than once.

    All columns share one shuffle: values are counted by column and value.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns))))
    found = df.select(cells.alias("cell")).where("cell.value IS NOT NULL").groupBy("cell.i", "cell.value").count()
    repeated = found.agg(*(F.count_if((F.col("i") == i) & (F.col("count") > 1)).alias(c) for i, c in enumerate(columns)))
    rows = (
        F.struct(F.lit(f"unique_{c}").alias("rule"), F.lit(model).alias("model"), F.lit("error").alias("severity"), F.col(c).alias("failures"))
        for c in columns
    )
    return repeated.select(F.inline(F.array(*rows)))


def table_report(df: DataFrame, model: str, more: list[tuple[str, str, Column]] = ()) -> DataFrame:
    """Failures of every catalogued rule of one table, and of ``more`` (rule, severity, condition of a violation)."""
    rules = RULES[model]
    checks = [
        (f"not_null_{c}", "warn" if (model, c) in MISSING_WARNINGS else "error", F.col(c).isNull()) for c in rules.required.split()
    ]
    # Labels arrive in any spelling; before the cleaning a customer's tier is a warning only.
    warnings = WARNINGS | ({"loyalty_tier"} if model.startswith("raw_") else set())
    checks += [(f"accepted_values_{c}", "warn" if c in warnings else "error", not_accepted(c)) for c in rules.labels.split()]
    if rules.known_customers:  # facts carry the key of their customer, if there is one
        unknown = F.col("customer_id").isNotNull() & F.col("customer_sk").isNull()
        checks.append(("relationships_customer_id", "warn", unknown))
    return rule_counts(df, model, [*checks, *more]).unionByName(repeated_values(df, model, rules.unique.split()))
