"""Mixing sources to target token counts by entropy balancing.

Every document gets a sampling rate as close to 1 as the targets allow. The
closest rates in the sense of relative entropy, with an upper limit, are
logistic tilts of a document's size with one multiplier per source. The
multipliers solve a convex dual, which Newton steps reach on counts of
documents by source and size; rates are then rounded into whole copies so that
each source's words stay next to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir
from clientele.llm.batches import quoted

#: A document is taken at most so many times.
MOST_COPIES = 3

#: Parts into which the documents of one source and size are spread.
SPREAD = 64

TOLERANCE = 1e-7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key without nulls that sorts like the source, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sizes: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``target`` of every source: its share by ``weight`` of all words, at most ``most`` times its own.

    ``sizes`` holds one row per source with ``source_size`` and ``weight``.
    What a full source can't take is shared among the others by weight, until
    none is above its limit: sources fill up in the order of limit over
    weight, so one ordered pass over the sources finds all that are full.
    """
    every, before = Window.partitionBy(), Window.orderBy("_fill", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    filled = sizes.withColumn("_fill", most * F.col("source_size") / F.col("weight"))
    filled = filled.withColumn(
        "_level",
        (F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
    )
    # The level rises until the first source that doesn't fill up, and falls after it.
    target = F.least(most * F.col("source_size"), F.max("_level").over(every) * F.col("weight"))
    return filled.withColumn("target", target.cast("double")).drop("_fill", "_level")


def balanced_rates(cells: DataFrame, sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``cells`` with the ``rate`` of their documents, so that each source meets its target.

    ``cells`` counts documents (``documents``) by ``source_key`` and ``size``.
    The Newton steps work on the log-odds of a source's words, in which the
    constraint is nearly linear; each step is one aggregation of the cells.
    """
    z = F.col("size") * F.col("source_documents") / F.col("source_size")
    # The exponent is kept in the range of a double; beyond it the rate is 0 or the limit.
    rate = most / (1 + (most - 1) * F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -F.col("multiplier") * z))))
    state = sources.select(
        "source_key", "source_size", "source_documents", "target", F.lit(0.0).alias("multiplier"), F.lit(1.0).alias("off")
    ).checkpoint()
    while True:
        words = F.col("documents") * F.col("size")
        now = (
            cells.join(state.drop("off"), "source_key")
            .where("target < %r * source_size AND size > 0" % float(most))
            .groupBy("source_key")
            .agg(F.sum(words * rate).alias("_got"), F.sum(words * z * rate * (1 - rate / most)).alias("_slope"))
        )
        full = most * F.col("source_size")
        odds = lambda x: F.log(x / (full - x))
        step = (odds(F.col("target")) - odds(F.col("_got"))) * F.col("_got") * (full - F.col("_got")) / (full * F.col("_slope"))
        state = (
            state.join(now, "source_key", "left")
            .select(
                *(c for c in state.columns if c not in ("multiplier", "off")),
                (F.col("multiplier") + F.coalesce(F.greatest(F.lit(-4.0), F.least(F.lit(4.0), step)), F.lit(0.0))).alias("multiplier"),
                F.coalesce(F.abs(F.col("_got") / F.col("target") - 1), F.lit(0.0)).alias("off"),
            )
            .checkpoint()
        )
        if not state.where(F.col("off") > TOLERANCE).limit(1).count():
            break
    exact = F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(rate)
    return cells.join(state.drop("off"), "source_key").withColumn("rate", exact)


def whole_copies(cells: DataFrame, most: int = MOST_COPIES, repairs: int = 3) -> DataFrame:
    """``cells`` with ``copies``: the copies that all documents of a cell get together.

    Expected copies are summed in the order of size and rounded there, so that
    errors cancel between documents of like size. What is still missing from
    a source's target is then mended by one copy more or less of the size that
    comes nearest to it, a few times.
    """
    by_size = Window.partitionBy("source_key").orderBy("size")
    expected = F.sum(F.col("documents") * F.col("rate")).over(by_size)
    before = F.sum(F.col("documents") * F.col("rate")).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    copies = F.round(expected) - F.round(F.coalesce(before, F.lit(0.0)))
    limit = most * F.col("documents")
    out = cells.withColumn("copies", F.greatest(F.lit(0), F.least(limit, copies.cast("long")))).checkpoint()
    for _ in range(repairs):
        missing = out.groupBy("source_key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_missing"))
        fits = ((F.col("_missing") > 0) & (F.col("copies") < limit)) | ((F.col("_missing") < 0) & (F.col("copies") > 0))
        left = F.abs(F.abs("_missing") - F.col("size"))
        mend = (
            out.join(missing, "source_key")
            .where(fits & (F.col("size") > 0) & (left < F.abs("_missing")))
            .groupBy("source_key")
            .agg(F.min_by(F.struct("size", F.signum("_missing").cast("long").alias("by")), F.struct(left, "size")).alias("_mend"))
        )
        change = F.when(F.col("_mend.size") == F.col("size"), F.col("_mend.by")).otherwise(0)
        out = (
            out.join(mend, "source_key", "left")
            .withColumn("copies", F.col("copies") + F.coalesce(change, F.lit(0)))
            .drop("_mend")
            .checkpoint()
        )
    return out


def mix_sources(
    docs: DataFrame,
    weight: Column,
    document_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    most: int = MOST_COPIES,
    carry: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``weight`` is an expression of ``rank``, a source's place by name from 0,
    null last. Repeated rows are documents of their own, and a null source is
    a source. Empty and null texts have size 0 and add nothing to a source;
    they are taken once. An empty table stays empty. Columns of the added
    names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in (docs.columns if carry is None else carry) if c not in added]
    order = F.xxhash64(F.col(quoted(document_id)), F.length(F.col(quoted(text))))
    sized = docs.select(
        *(F.col(quoted(c)).alias(f"_carried{i}") for i, c in enumerate(kept)),
        source_key(F.col(quoted(source))).alias("source_key"),
        word_count(F.col(quoted(text)).cast("string")).alias("size"),
        order.alias("_order"),
        F.pmod(order, F.lit(SPREAD)).cast("int").alias("_part"),
    )
    parts = sized.groupBy("source_key", "size", "_part").agg(F.count("*").alias("_in_part")).checkpoint()
    cells = parts.groupBy("source_key", "size").agg(F.sum("_in_part").alias("documents")).checkpoint()
    sizes = cells.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("source_documents")
    )
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy("source_key")) - 1).withColumn("weight", weight)
    sources = source_targets(ranked, most).checkpoint()
    copies = whole_copies(balanced_rates(cells.where("size > 0"), sources.where("source_size > 0"), most), most)
    earlier = Window.partitionBy("source_key", "size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        parts.withColumn("_before", F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)))
        .join(copies.select("source_key", "size", "documents", F.col("copies").alias("_all")), ["source_key", "size"], "left")
        .join(sources.select("source_key", "source_size", "target"), "source_key")
        .checkpoint()
    )
    place = F.col("_before") + F.row_number().over(Window.partitionBy("source_key", "size", "_part").orderBy("_order")) - 1
    each = F.floor(F.col("_all") / F.col("documents"))
    taken = each + (place < F.col("_all") - each * F.col("documents")).cast("long")
    return (
        sized.join(shares, ["source_key", "size", "_part"])
        .withColumn("copies", F.coalesce(taken, F.lit(1)).cast("long"))
        .select(*(F.col(f"_carried{i}").alias(c) for i, c in enumerate(kept)), *added)
    )
