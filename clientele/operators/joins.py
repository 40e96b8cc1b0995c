"""Looking up values for rows of which a few keys hold a large share.

A shuffle brings all rows of a key to one task. Heavy keys are therefore found
first. They are few by definition, so what they look up is broadcast, and their
rows are spread over all tasks; all other rows are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds more than one in so many rows; there can't be as many heavy keys as that.
HEAVY_SHARE = 1000

#: With fewer rows than this, no key burdens a task.
HEAVY_ROWS = 100_000

#: Parts into which the rows of heavy keys are spread.
PARTS = 4096


def heavy_keys(rows: DataFrame, key: str, share: int = HEAVY_SHARE, least: int = HEAVY_ROWS) -> DataFrame:
    """Keys that hold more than one in ``share`` rows and more than ``least``: fewer than ``share`` keys."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    heavy = counts.where(F.col("_rows") > least).crossJoin(F.broadcast(total)).where(F.col("_rows") * share > F.col("_total"))
    return heavy.where(F.col(key).isNotNull()).select(key)


def look_up(rows: DataFrame, values: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per ``key``; null where there is none."""
    found = [c for c in values.columns if c != key]
    # Fewer rows than HEAVY_SHARE, see heavy_keys.
    few = heavy.join(values, key, "left").select(key, F.struct(*found).alias("_few"))
    spread = rows.join(F.broadcast(few), key, "left")
    part = F.when(F.col("_few").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)))
    many = values.select(key, F.struct(*found).alias("_many"), F.lit(0).cast("bigint").alias("_part"))
    joined = spread.withColumn("_part", part.cast("bigint")).join(many, [key, "_part"], "left")
    value = F.coalesce("_few", "_many")
    return joined.select(*rows.columns, *(value[c].alias(c) for c in found))
