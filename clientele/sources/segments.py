"""Small lookup tables: the segment catalog and the calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_COLUMNS = (
    "segment_id int, segment_name string, cluster_id int, value_score_min int, "
    "value_score_max int, churn_risk_max int, description string, recommended_action string, "
    "activation_channels string"
)

#: The six customer segments: id, name, cluster id, value score range, churn ceiling,
#: description, recommended action and activation channels ("|"-separated).
SEGMENTS = [
    (0, "High-Value Loyalists", 0, 75, 100, 30, "High RFM + high engagement + low churn risk",
     "Early access + loyalty rewards + premium bundles", "email|push"),
    (1, "Deal Seekers", 1, 40, 70, 60, "Mid RFM + high discount ratio + promo driven",
     "Flash sale alerts + coupons + price drop notifications", "email|sms"),
    (2, "New and Promising", 2, 50, 80, 50, "Recent acquisition + growing + low order count",
     "Onboarding journey + first purchase incentive + education", "email|push"),
    (3, "Browsers Low Conversion", 3, 20, 50, 70,
     "High sessions + low purchase rate + high cart abandon",
     "Retargeting + social proof + urgency messaging", "display|paid_social"),
    (4, "At Risk Churning", 4, 10, 40, 90, "Low recency + declining frequency + high churn risk",
     "Win back campaign + satisfaction survey + special offer", "email|sms"),
    (5, "Premium Niche Buyers", 5, 50, 80, 40,
     "Low volume + very high AOV + low discount sensitivity",
     "Curated recommendations + exclusive previews + VIP access", "email"),
]


def segment_catalog(spark: SparkSession) -> DataFrame:
    """The six segment definitions, with activation channels as an array."""
    return spark.createDataFrame(SEGMENTS, SEGMENT_COLUMNS).withColumn(
        "activation_channels", F.split("activation_channels", r"\|")
    )


def date_spine(spark: SparkSession, start: date = date(2020, 1, 1), end: date = date(2030, 12, 31)) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``date_day``."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
