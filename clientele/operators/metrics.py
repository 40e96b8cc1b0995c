"""Metric catalogs over the customer profile.

Three catalogs exist and deliberately disagree, because each feeds a different
consumer; they are kept apart instead of being reconciled:

* the metric catalog (:data:`METRICS`, :func:`ratio_metrics`): churn rate is
  fraud tier ``HIGH`` over *active* customers;
* the semantic view (:func:`semantic_view_metrics`): churn rate and revenue per
  customer divide by *all* customers;
* the dashboard export (:func:`kpi_summary`, :func:`kpi_breakdowns`): churn is
  the inactive share, "high risk" counts tier ``MEDIUM``, and mean order value
  skips zeros.

Every metric is a named aggregate ``Column``; a request is one
``groupBy(*dims).agg(...)`` pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import as_money, round_half_away

c = F.col


def _mean(col: str) -> Column:
    """Unweighted customer mean as a double; summed as decimal so the result does not depend on order."""
    return F.sum(c(col).cast("decimal(38,12)")).cast("double") / F.count(c(col))


#: The metric catalog: name -> aggregate over one row per customer.
METRICS: dict[str, Callable[[], Column]] = {
    "total_customers": lambda: F.count("customer_id"),
    "active_customers": lambda: F.count_if(c("is_active")),
    "high_risk_customer_count": lambda: F.count_if(c("risk_tier") == "HIGH"),
    "total_revenue": lambda: as_money(F.sum("total_revenue")),
    "revenue_last_30d": lambda: as_money(F.sum("revenue_last_30d")),
    "revenue_last_90d": lambda: as_money(F.sum("revenue_last_90d")),
    "avg_order_value": lambda: _mean("avg_order_value"),
    "avg_customer_value_score": lambda: _mean("customer_value_score"),
    "avg_churn_risk_score": lambda: _mean("churn_risk_score"),
    "avg_personalization_score": lambda: _mean("personalization_score"),
    "avg_recency_days": lambda: _mean("recency_days"),
    "avg_cart_abandon_rate": lambda: _mean("cart_abandon_rate"),
    "avg_email_open_rate": lambda: _mean("email_open_rate"),
    "avg_email_click_rate": lambda: _mean("email_click_rate"),
    "avg_failed_txn_rate": lambda: _mean("failed_txn_rate"),
    "avg_chargeback_rate": lambda: _mean("chargeback_rate"),
}

#: Measures declared without a metric of their own.
MEASURES_ONLY: dict[str, Callable[[], Column]] = {
    "avg_total_orders": lambda: _mean("total_orders"),
    "avg_fraud_signal_count": lambda: _mean("fraud_signal_count"),
}

#: Dimensions a metric may be sliced by.
DIMENSIONS = (
    "loyalty_tier",
    "tenure_band",
    "age_band",
    "region",
    "acquisition_channel",
    "risk_tier",
    "is_active",
    "preferred_channel",
)


def _check(names: Sequence[str], known: dict, kind: str) -> None:
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"unknown {kind}: {', '.join(unknown)}")


def metrics(profile: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Chosen metrics of the catalog, optionally grouped by dimensions."""
    names = list(names or METRICS)
    _check(names, {**METRICS, **MEASURES_ONLY}, "metric")
    _check(by, dict.fromkeys(DIMENSIONS), "dimension")
    catalog = {**METRICS, **MEASURES_ONLY}
    return profile.groupBy(*by).agg(*[catalog[n]().alias(n) for n in names])


def ratio_metrics(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Churn rate (fraud tier HIGH over active customers) and revenue per active customer,
    divided after aggregation; null when a group has no active customer."""
    agg = profile.groupBy(*by).agg(
        F.count_if("is_active").alias("active_customers"),
        F.count_if(c("risk_tier") == "HIGH").alias("high_risk_customers"),
        F.sum("total_revenue").alias("_revenue"),
    )
    active = c("active_customers")
    return agg.select(
        *by,
        "active_customers",
        "high_risk_customers",
        F.when(active > 0, c("high_risk_customers") / active).alias("churn_rate"),
        F.when(active > 0, c("_revenue").cast("double") / active).alias("revenue_per_active_customer"),
    )


def metrics_by_dimension(
    profile: DataFrame, by: Sequence[str] = ("region", "acquisition_channel")
) -> DataFrame:
    """Core metrics sliced by dimensions; null dimension values form their own groups."""
    return metrics(
        profile,
        ["total_customers", "active_customers", "total_revenue", "avg_customer_value_score", "avg_churn_risk_score"],
        by,
    )


def metrics_by_last_order_day(profile: DataFrame, spine: DataFrame | None = None) -> DataFrame:
    """Customers, revenue and mean value score by the day of each customer's last order.

    A cohort view, not revenue per day. With ``spine`` (a ``date_day`` calendar)
    the days without any customer appear with zero counts.
    """
    agg = profile.groupBy(F.to_date("last_order_date").alias("metric_day")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        as_money(F.sum("total_revenue")).alias("total_revenue"),
        _mean("customer_value_score").alias("avg_customer_value_score"),
    )
    if spine is None:
        return agg
    return spine.select(F.col("date_day").alias("metric_day")).join(agg, "metric_day", "full").select(
        "metric_day",
        F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        "avg_customer_value_score",
    )


def metrics_by_time(
    profile: DataFrame,
    grain: str = "month",
    fill_gaps: bool = False,
    time_col: str = "last_order_date",
) -> DataFrame:
    """Customers, revenue and mean value score by the ``grain`` period of ``time_col``.

    ``grain`` is ``day``, ``week``, ``month``, ``quarter`` or ``year``. With
    ``fill_gaps`` every period between the first and the last one present
    appears, empty ones with zero counts; customers without a date keep their
    own null-period row.
    """
    steps = {"day": "1 DAY", "week": "7 DAY", "month": "1 MONTH", "quarter": "3 MONTH", "year": "1 YEAR"}
    if grain not in steps:
        raise ValueError(f"unknown grain: {grain}")
    period = F.to_date(F.date_trunc(grain, F.col(time_col)))
    agg = profile.groupBy(period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        as_money(F.sum("total_revenue")).alias("total_revenue"),
        _mean("customer_value_score").alias("avg_customer_value_score"),
    )
    if not fill_gaps:
        return agg
    bounds = agg.agg(F.min("period_start").alias("_lo"), F.max("period_start").alias("_hi"))
    periods = bounds.select(F.explode(F.expr(f"sequence(_lo, _hi, INTERVAL {steps[grain]})")).alias("period_start"))
    filled = periods.join(agg, "period_start", "left").select(
        "period_start",
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        "avg_customer_value_score",
    )
    return filled.unionByName(agg.where(F.col("period_start").isNull()))


def loyalty_tier_scorecard(profile: DataFrame) -> DataFrame:
    """Per tier: customers, mean value and churn scores, percent in fraud tier HIGH and revenue;
    rounded half away from zero to 2 places, best value score first."""
    agg = profile.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        _mean("customer_value_score").alias("_value"),
        _mean("churn_risk_score").alias("_churn"),
        F.count_if(c("risk_tier") == "HIGH").alias("_high"),
        F.sum("total_revenue").alias("_revenue"),
    )
    return agg.select(
        "loyalty_tier",
        "customers",
        round_half_away("_value", 2).alias("avg_value_score"),
        round_half_away("_churn", 2).alias("avg_churn_score"),
        round_half_away(F.lit(100) * c("_high").cast("decimal(38,10)") / c("customers"), 2).alias(
            "churn_rate_pct"
        ),
        F.round(c("_revenue"), 2).cast("decimal(38,2)").alias("revenue"),
    ).orderBy(F.col("avg_value_score").desc_nulls_last(), F.col("loyalty_tier").asc_nulls_last())


def revenue_recency_by_tier(dim: DataFrame, order_summary: DataFrame) -> DataFrame:
    """Revenue and mean recency per loyalty tier: customers without valid orders count revenue 0
    and recency 999."""
    j = dim.select("customer_id", "loyalty_tier").join(
        order_summary.select("customer_id", "total_revenue", "recency_days"), "customer_id", "left"
    )
    return j.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        as_money(F.coalesce(F.sum("total_revenue"), F.lit(0))).alias("total_revenue"),
        (F.sum(F.coalesce(c("recency_days"), F.lit(999))).cast("double") / F.count(F.lit(1))).alias(
            "avg_recency_days"
        ),
    )


# Semantic view: facts, dimensions and metrics over the profile joined 1:1 to the dimension.

SEMANTIC_FACTS = (
    "total_revenue", "revenue_last_30d", "revenue_last_90d", "avg_order_value", "max_order_value",
    "total_orders", "orders_last_30d", "orders_last_90d", "recency_days", "return_rate",
    "discount_ratio", "total_sessions", "sessions_last_30d", "cart_abandon_rate",
    "cart_to_purchase_rate", "avg_session_duration_seconds", "email_open_rate", "email_click_rate",
    "email_conversion_rate", "total_campaigns_received", "campaigns_converted", "failed_txn_rate",
    "chargeback_rate", "chargeback_count", "refund_rate", "fraud_signal_count",
    "customer_value_score", "churn_risk_score", "personalization_score",
)

SEMANTIC_DIMENSIONS = (
    "loyalty_tier", "tenure_band", "age_band", "gender", "region", "state", "city",
    "acquisition_channel", "is_active", "risk_tier", "high_risk_device_flag", "multiple_cards_flag",
    "has_chargeback_flag", "first_order_date", "last_order_date", "signup_date",
)

SEMANTIC_METRICS: dict[str, Callable[[], Column]] = {
    "total_customers": lambda: F.count(F.lit(1)),
    "active_customers": lambda: F.count_if("is_active"),
    "total_revenue": lambda: as_money(F.sum("total_revenue")),
    "revenue_last_30d": lambda: as_money(F.sum("revenue_last_30d")),
    "revenue_last_90d": lambda: as_money(F.sum("revenue_last_90d")),
    "avg_order_value": lambda: _mean("avg_order_value"),
    "revenue_per_customer": lambda: F.sum("total_revenue").cast("double") / F.count(F.lit(1)),
    "avg_customer_value_score": lambda: _mean("customer_value_score"),
    "avg_churn_risk_score": lambda: _mean("churn_risk_score"),
    "avg_personalization_score": lambda: _mean("personalization_score"),
    "high_risk_customers": lambda: F.count_if(c("risk_tier") == "HIGH"),
    "churn_rate": lambda: F.count_if(c("risk_tier") == "HIGH") / F.count(F.lit(1)),
    "avg_fraud_signal_count": lambda: _mean("fraud_signal_count"),
    "avg_cart_abandon_rate": lambda: _mean("cart_abandon_rate"),
    "avg_email_open_rate": lambda: _mean("email_open_rate"),
    "avg_email_click_rate": lambda: _mean("email_click_rate"),
    "avg_failed_txn_rate": lambda: _mean("failed_txn_rate"),
    "avg_chargeback_rate": lambda: _mean("chargeback_rate"),
}


def semantic_view(profile: DataFrame, dim: DataFrame) -> DataFrame:
    """Profile joined 1:1 to the dimension, exposing the view's key, dimensions and facts.

    Descriptive attributes (gender, state, city, signup date) come from the
    dimension; everything else from the profile.
    """
    from_dim = ["gender", "state", "city", "signup_date"]
    columns = [*SEMANTIC_FACTS, *SEMANTIC_DIMENSIONS]
    p = profile.select("customer_id", *[name for name in columns if name not in from_dim])
    return p.join(dim.select("customer_id", *from_dim), "customer_id", "left").select("customer_id", *columns)


def semantic_view_metrics(
    profile: DataFrame, dim: DataFrame, by: Sequence[str] = ("loyalty_tier",), names: Sequence[str] | None = None
) -> DataFrame:
    """Query the semantic view: any metric set by any dimension set."""
    names = list(names or SEMANTIC_METRICS)
    _check(names, SEMANTIC_METRICS, "metric")
    _check(by, dict.fromkeys(SEMANTIC_DIMENSIONS), "dimension")
    view = semantic_view(profile, dim)
    return view.groupBy(*by).agg(*[SEMANTIC_METRICS[n]().alias(n) for n in names])


# Dashboard export: 18 headline values and 12 label/value breakdowns.

def _inactive_share() -> Column:
    return F.avg(F.when(~c("is_active"), 1.0).otherwise(0.0))


def kpi_summary(profile: DataFrame) -> DataFrame:
    """Eighteen headline KPIs in one aggregate, with the dashboard's own definitions and roundings."""
    active = F.count_if("is_active")
    return profile.agg(
        F.count(F.lit(1)).alias("total_customers"),
        active.alias("active_customers"),
        round_half_away(_inactive_share(), 3).alias("churn_rate"),
        F.round(F.sum("total_revenue"), 0).cast("decimal(38,0)").alias("total_revenue"),
        F.round(F.sum("revenue_last_30d"), 0).cast("decimal(38,0)").alias("revenue_last_30d"),
        F.round(F.sum("revenue_last_90d"), 0).cast("decimal(38,0)").alias("revenue_last_90d"),
        round_half_away(
            F.avg(F.when(c("avg_order_value") > 0, c("avg_order_value").cast("decimal(38,12)"))), 0
        ).alias("avg_order_value"),
        round_half_away(
            F.when(active > 0, F.sum("total_revenue").cast("decimal(38,12)") / active), 1
        ).alias("revenue_per_active_customer"),
        round_half_away(_mean("customer_value_score"), 1).alias("avg_customer_value_score"),
        F.count_if(c("risk_tier") == "MEDIUM").alias("high_risk_customer_count"),
        round_half_away(_mean("churn_risk_score"), 1).alias("avg_churn_risk_score"),
        round_half_away(_mean("failed_txn_rate"), 3).alias("avg_failed_txn_rate"),
        round_half_away(_mean("chargeback_rate"), 3).alias("avg_chargeback_rate"),
        round_half_away(_mean("cart_abandon_rate"), 3).alias("avg_cart_abandon_rate"),
        round_half_away(_mean("email_open_rate"), 3).alias("avg_email_open_rate"),
        round_half_away(_mean("email_click_rate"), 3).alias("avg_email_click_rate"),
        round_half_away(_mean("personalization_score"), 1).alias("avg_personalization_score"),
        round_half_away(_mean("recency_days"), 1).alias("avg_recency_days"),
    )


def _kept_mean(col: str, keep: Column) -> Column:
    x = F.when(keep, c(col))
    return F.sum(x.cast("decimal(38,12)")).cast("double") / F.count(x)


def _kept_count(keep: Column) -> Column:
    return F.count_if(keep).cast("double")


def _kept_sum_rounded(col: str, keep: Column) -> Column:
    return F.round(F.sum(F.when(keep, c(col))), 0).cast("double")


def _kept_inactive_share(keep: Column) -> Column:
    return round_half_away(F.avg(F.when(keep, F.when(~c("is_active"), 1.0).otherwise(0.0))), 3)


#: The twelve dashboard breakdowns:
#: name -> (dimension, value given the row filter, row filter, list order).
KPI_BREAKDOWNS: dict[str, tuple[str, Callable[[Column], Column], Callable[[], Column] | None, str]] = {
    "total_customers_by_loyalty_tier": ("loyalty_tier", _kept_count, None, "value_desc"),
    "active_customers_by_age_band": ("age_band", _kept_count, lambda: c("is_active"), "label"),
    "avg_recency_days_by_loyalty_tier": (
        "loyalty_tier", lambda k: round_half_away(_kept_mean("recency_days", k), 1), None, "value_asc"),
    "total_revenue_by_loyalty_tier": (
        "loyalty_tier", lambda k: _kept_sum_rounded("total_revenue", k), None, "value_desc"),
    "revenue_last_30d_by_age_band": (
        "age_band", lambda k: _kept_sum_rounded("revenue_last_30d", k), None, "label"),
    "avg_order_value_by_loyalty_tier": (
        "loyalty_tier", lambda k: round_half_away(_kept_mean("avg_order_value", k), 0),
        lambda: c("avg_order_value") > 0, "value_desc"),
    "churn_rate_by_acquisition_channel": ("acquisition_channel", _kept_inactive_share, None, "value_desc"),
    "high_risk_by_loyalty_tier": ("loyalty_tier", _kept_count, lambda: c("risk_tier") == "MEDIUM", "value_desc"),
    "avg_churn_risk_score_by_loyalty_tier": (
        "loyalty_tier", lambda k: round_half_away(_kept_mean("churn_risk_score", k), 1), None, "value_desc"),
    "avg_email_open_rate_by_loyalty_tier": (
        "loyalty_tier", lambda k: round_half_away(_kept_mean("email_open_rate", k), 3), None, "value_desc"),
    "avg_email_click_rate_by_loyalty_tier": (
        "loyalty_tier", lambda k: round_half_away(_kept_mean("email_click_rate", k), 3), None, "value_desc"),
    "avg_personalization_score_by_age_band": (
        "age_band", lambda k: round_half_away(_kept_mean("personalization_score", k), 1), None, "label"),
}


def kpi_breakdowns(profile: DataFrame) -> DataFrame:
    """All twelve label/value breakdowns as rows (breakdown, position, label, value).

    The three dimensions are aggregated in one ``GROUPING SETS`` pass and each
    breakdown's row filter is a conditional aggregate, so the profile is read
    once. A group emptied by its filter is omitted; a null value becomes 0; a
    null label is written ``None``. ``position`` orders each list as shown.
    """
    dims = sorted({d for d, _, _, _ in KPI_BREAKDOWNS.values()})
    aggs = []
    for name, (_, value, cond, _) in KPI_BREAKDOWNS.items():
        keep = F.coalesce(cond(), F.lit(False)) if cond is not None else F.lit(True)
        aggs.append(F.count_if(keep).alias(f"_{name}_n"))
        aggs.append(value(keep).alias(f"_{name}_v"))
    grouped = profile.groupingSets([[d] for d in dims], *dims).agg(
        *aggs, *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    entries = [
        F.struct(
            F.lit(name).alias("breakdown"),
            (c(f"_g_{dim}") == 0).alias("_mine"),
            c(f"_{name}_n").alias("_n"),
            F.coalesce(c(dim).cast("string"), F.lit("None")).alias("label"),
            F.coalesce(c(f"_{name}_v").cast("double"), F.lit(0.0)).alias("value"),
        )
        for name, (dim, _, _, _) in KPI_BREAKDOWNS.items()
    ]
    out = grouped.select(F.inline(F.array(*entries))).where(c("_mine") & (c("_n") > 0))
    order = F.create_map(
        *[x for name, (_, _, _, o) in KPI_BREAKDOWNS.items() for x in (F.lit(name), F.lit(o))]
    )[c("breakdown")]
    from pyspark.sql import Window

    w = Window.partitionBy("breakdown").orderBy(
        F.when(order == "value_desc", -c("value")).when(order == "value_asc", c("value")),
        c("label"),
    )
    return out.select("breakdown", F.row_number().over(w).alias("position"), "label", "value")
