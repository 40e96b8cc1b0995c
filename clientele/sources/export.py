"""The dashboard's KPI document."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import ntz


def export_kpis(summary: DataFrame, breakdowns: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Write one JSON document: the stamp, the scalar KPIs and the label/value lists, all at top level.

    Breakdown lists are built with ``collect_list`` per breakdown; each holds
    one entry per group label, so the document's size is bounded by the number
    of tiers, bands and channels, not by the number of customers. Decimals are
    written as numbers, and a KPI without a value as null. Returns the one-row ``document`` table that was written.
    """
    lists = breakdowns.groupBy("breakdown").agg(
        F.array_sort(F.collect_list(F.struct("position", "label", "value"))).alias("_items")
    ).select(
        "breakdown",
        F.transform("_items", lambda x: F.struct(x["label"].alias("label"), x["value"].alias("value"))).alias(
            "items"
        ),
    )
    # One column per breakdown: the names are a fixed catalog.
    by_name = lists.groupBy().pivot("breakdown").agg(F.first("items"))
    scalars = summary.select(*[F.col(c).cast("double").alias(c) for c in summary.columns])
    stamp = F.date_format(ntz(as_of), "yyyy-MM-dd HH:mm 'UTC'")
    doc = scalars.crossJoin(by_name).select(
        F.to_json(F.struct(stamp.alias("updated_at"), "*"), {"ignoreNullFields": "false"}).alias("document")
    )
    doc.coalesce(1).write.mode("overwrite").text(path)
    return doc.sparkSession.read.text(path).select(F.col("value").alias("document"))
