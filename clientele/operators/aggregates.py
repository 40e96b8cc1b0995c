"""Aggregation building blocks shared by the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_mode(df: DataFrame, keys: list[str], value: str, weight: str, alias: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``keys`` when each row stands for ``weight`` rows.

    Ties go to the smallest value. Two partial aggregations: the first sums
    weights per (keys, value) map-side, the second keeps the best pair, so no
    group is ever materialised whole.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.sum(weight).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counted.groupBy(*keys).agg(best["_v"].alias(alias))


def mode_of(col: str):
    """Most frequent non-null value; ties go to the smallest value."""
    return F.mode(F.col(col), deterministic=True)


def weighted_modes(df: DataFrame, key: str, values: dict[str, str], weight: str) -> DataFrame:
    """Several weighted modes per ``key`` in one pass: ``values`` maps column -> output name.

    The value columns are stacked into (kind, value) rows, so one pair of
    partial aggregations serves all of them; ties go to the smallest value.
    """
    stacked = df.select(
        key,
        F.col(weight).alias("_w"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_kind"), F.col(c).cast("string").alias("_v")) for c in values])
        ).alias("_e"),
    ).select(key, "_w", "_e._kind", "_e._v")
    best = (
        stacked.where(F.col("_v").isNotNull())
        .groupBy(key, "_kind", "_v")
        .agg(F.sum("_w").alias("_n"))
        .groupBy(key, "_kind")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_v"))).alias("_best"))
    )
    return best.groupBy(key).agg(
        *[F.max(F.when(F.col("_kind") == c, F.col("_best._v"))).alias(out) for c, out in values.items()]
    )
