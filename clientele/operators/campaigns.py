"""Campaign response per customer and per campaign.

Rates are over every send of every campaign type, although they carry e-mail
names, because the dashboards were built on those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import as_money
from clientele.operators.aggregates import mode_of


def campaign_summary(campaigns: DataFrame) -> DataFrame:
    """Per customer: sends, opens, clicks, conversions, unsubscribes, rates, revenue, preferred type."""
    agg = campaigns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_campaigns_received"),
        F.count_if("is_opened").alias("campaigns_opened"),
        F.count_if("is_clicked").alias("campaigns_clicked"),
        F.count_if("is_converted").alias("campaigns_converted"),
        F.count_if("is_unsubscribed").alias("campaigns_unsubscribed"),
        as_money(F.sum("conversion_amount")).alias("total_campaign_revenue"),
        mode_of("campaign_type").alias("preferred_campaign_type"),
    )
    n = F.col("total_campaigns_received").cast("double")
    return agg.select(
        "customer_id",
        "total_campaigns_received",
        "campaigns_opened",
        "campaigns_clicked",
        "campaigns_converted",
        "campaigns_unsubscribed",
        (F.col("campaigns_opened") / n).alias("email_open_rate"),
        (F.col("campaigns_clicked") / n).alias("email_click_rate"),
        (F.col("campaigns_converted") / n).alias("email_conversion_rate"),
        "total_campaign_revenue",
        "preferred_campaign_type",
    )


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Per campaign: funnel counts, rates, revenue and the exact median hours to open.

    The median keeps one counter per distinct hour value, merged map-side, so a
    campaign sent to most customers costs no more than a small one.
    """
    agg = campaigns.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if("is_opened").alias("opens"),
        F.count_if("is_clicked").alias("clicks"),
        F.count_if("is_converted").alias("conversions"),
        F.count_if("is_unsubscribed").alias("unsubscribes"),
        as_money(F.sum("conversion_amount")).alias("revenue"),
        F.median("hours_to_open").cast("double").alias("median_hours_to_open"),
    )
    n = F.col("sends").cast("double")
    return agg.select(
        "campaign_id",
        "sends",
        "opens",
        "clicks",
        "conversions",
        "unsubscribes",
        (F.col("opens") / n).alias("open_rate"),
        (F.col("clicks") / n).alias("click_rate"),
        (F.col("conversions") / n).alias("conversion_rate"),
        "revenue",
        "median_hours_to_open",
    )
