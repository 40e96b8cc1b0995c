"""Daily totals per customer, from which trailing figures are added up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.columns import as_money
from clientele.operators.orders import valid_orders

#: Trailing sums of the daily totals, as (total, days before the day itself).
TRAILING = (
    ("orders", 30),
    ("orders", 90),
    ("revenue", 30),
    ("revenue", 90),
    ("failed_payments", 30),
    ("sessions", 7),
    ("sessions", 30),
)

TOTALS = ("orders", "revenue", "payments", "failed_payments", "sessions")


def _by_day(rows: DataFrame, day: str, **totals: Column) -> DataFrame:
    """Totals per customer and day; those that ``rows`` don't have are 0."""
    dated = rows.where(F.col(day).isNotNull()).groupBy("customer_id", F.col(day).alias("activity_date"))
    return dated.agg(*(totals.get(name, F.lit(0)).cast("decimal(38,2)").alias(name) for name in TOTALS))


def daily_activity(orders: DataFrame, transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per customer and day with an order, a payment or a session.

    Orders are those neither cancelled nor returned, each counted once. Undated
    records don't count. Trailing sums run over the customer's own days, at most
    one row per day, so a customer with very many events costs no more than others.
    """
    started = sessions.where(F.col("session_id").isNotNull()).withColumn("_day", F.to_date("session_start"))
    parts = [
        _by_day(valid_orders(orders), "order_date_day", orders=F.count("*"), revenue=F.sum("net_revenue")),
        _by_day(transactions, "transaction_date_day", payments=F.count("*"), failed_payments=F.count_if("is_failed")),
        _by_day(started, "_day", sessions=F.count("*")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    days = rows.groupBy("customer_id", "activity_date").agg(
        *(as_money(F.sum(name)).alias(name) if name == "revenue" else F.sum(name).cast("bigint").alias(name) for name in TOTALS)
    )
    own = Window.partitionBy("customer_id").orderBy(F.unix_date("activity_date"))
    trailing = [F.sum(name).over(own.rangeBetween(-n, 0)).alias(f"{name}_{n}d") for name, n in TRAILING]
    return days.select("*", *trailing).withColumns({f"revenue_{n}d": as_money(f"revenue_{n}d") for n in (30, 90)})
