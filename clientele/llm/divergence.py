"""How much the word use of a corpus's sources differs, language by language.

Copies of a text count once for every time they occur, but are read only once:
equal texts of a language are merged first, with the number of copies in each
source. Word counts and document frequencies are then added with these weights.
Sources are compared over the frequent words of their language; only the words
that a source does have are looked at one by one, and those it lacks, which all
have the same smoothed share, are added up in one step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.batches import quoted, staged

#: A word is compared if so many documents of the language have it.
LEAST_DOCUMENTS = 30

#: Added to every count, so that no share is zero.
SMOOTHING = 5

#: Shares are whole numbers of parts in this many.
SCALE = 1_000_000_000

#: Words listed per source.
MOST_TERMS = 50

#: Different words that a task counts before it hands them on.
COUNTED = 500_000

#: Word counts that are compared in one task.
COMPARED = 250_000

# Words are runs of letters A-Z and of all characters beyond ASCII. In UTF-8 these are
# whole bytes, so texts can be split as bytes: everything else becomes a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTS = "lang string, source string, term string, count long, documents long"


def merged_texts(docs: DataFrame) -> DataFrame:
    """Every different ``text`` of a ``lang`` with ``copies``, an array of its sources and their number of copies."""
    hashed = docs.withColumn("_digest", F.sha2(F.col("text").cast("binary"), 256))
    keys = ["lang", "_digest"]
    copies = hashed.groupBy(*keys, "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy(*keys).agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = hashed.groupBy(*keys).agg(F.first("text").alias("text"))
    return texts.join(copies, keys).select("lang", "text", "copies")


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word by language and source, and the documents that have it.

    The rows of one word lie together, so what follows can compare its sources without moving them again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                n = len(found)
                terms = pa.array([term.decode() for term in found], pa.string())
                numbers = [pa.array(c.values(), pa.int64()) for c in (found, documents[lang, source])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms, *numbers],
                    names=["lang", "source", "term", "count", "documents"],
                )
            counts.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for i in range(batch.num_rows):
                lang, text, copies = (column[i].as_py() for column in batch.columns)
                found = Counter(text.translate(WORD_BYTES).split())
                for copy in copies:
                    key, n = (lang, copy["source"]), copy["n"]
                    total, having = counts.setdefault(key, Counter()), documents.setdefault(key, Counter())
                    held -= len(total)
                    for term, times in found.items():
                        total[term] += times * n
                        having[term] += n
                    held += len(total)
                if held > COUNTED:
                    yield from counted()
                    held = 0
        yield from counted()

    found = texts.select("lang", F.col("text").cast("binary"), "copies").mapInArrow(count, COUNTS).repartition("lang", "term")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, size: Column, vocabulary: Column) -> Column:
    """A word's smoothed share in all words of a group, as a whole number; null without any word to compare."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    whole = F.nullif(size + SMOOTHING * vocabulary, F.lit(0)).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, whole)


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``first``, ``second`` and ``distance``: the summed differences of word shares of two sources.

    ``shares`` has the ``share`` of every ``term`` that a source has;
    ``sources`` has ``zero``, a source's share of each word that it lacks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        listed = rows.filter(pc.is_null(rows["term"])).sort_by("source")
        names, zeros = listed["source"].to_pylist(), listed["share"].to_numpy()
        rows = rows.filter(pc.is_valid(rows["term"]))
        at = pc.index_in(rows["source"], value_set=listed["source"].combine_chunks()).to_numpy()
        order = np.argsort(at, kind="stable")
        at, part = at[order], rows["share"].to_numpy()[order]
        terms, term = np.unique(rows["term"].to_numpy(zero_copy_only=False)[order], return_inverse=True)
        bounds = np.searchsorted(at, np.arange(len(names) + 1))
        for i in range(len(names) - 1):
            own = np.full(len(terms), zeros[i], dtype=np.int64)
            own[term[bounds[i] : bounds[i + 1]]] = part[bounds[i] : bounds[i + 1]]
            # As if the other sources had none of the words,
            ordered = np.sort(own)
            sums = np.concatenate([[0], np.cumsum(ordered)])
            below, other = np.searchsorted(ordered, zeros[i + 1 :]), zeros[i + 1 :]
            distance = other * (2 * below - len(terms)) + sums[-1] - 2 * sums[below]
            # and then corrected for those that they have.
            rest = slice(bounds[i + 1], None)
            change = np.abs(own[term[rest]] - part[rest]) - np.abs(own[term[rest]] - zeros[at[rest]])
            sums = np.concatenate([[0], np.cumsum(change)])
            distance = distance + np.diff(sums[bounds[i + 1 :] - bounds[i + 1]])
            n = len(distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array([listed["lang"][0].as_py()] * n), pa.array([names[i]] * n), pa.array(names[i + 1 :]), pa.array(distance)],
                names=["lang", "first", "second", "distance"],
            )

    parts = 1 + shares.count() // COMPARED
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    listed = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("zero").alias("share"), everywhere.alias("part"))
    found = dealt.unionByName(listed).groupBy("lang", "part").applyInArrow(
        compare, "lang string, first string, second string, distance long"
    )
    return found.groupBy("lang", "first", "second").agg(F.sum("distance").alias("distance"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source, the other sources by distance, and the words that it uses more than its language does.

    Rows of ``part`` "pair" name every other source of the language in
    ``item``; ``value`` is the summed difference of word shares. Rows of "term"
    name up to ``MOST_TERMS`` words whose share exceeds that in the whole
    language; ``value`` is the excess. ``rank`` counts from 1 by falling value.

    A null text, language or source is read as an empty one. Repeated rows
    count as often as they occur, and an empty table gives no rows. In a
    language without frequent words all distances are 0.
    """
    fields = {"lang": lang, "source": source, "text": text}
    docs = docs.select(*(F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")).alias(name) for name, c in fields.items()))
    everywhere = Window.partitionBy("lang", "term")
    counts = term_counts(merged_texts(docs)).select(
        "lang",
        "source",
        "term",
        "count",
        F.sum("count").over(everywhere).alias("lang_count"),
        F.sum("documents").over(everywhere).alias("_documents"),
        F.row_number().over(everywhere.orderBy("source")).alias("_nth"),
    )
    counts = staged(counts.where(F.col("_documents") >= LEAST_DOCUMENTS).drop("_documents"), "divergence-counts")

    size = counts.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    vocabulary = counts.groupBy("lang").agg(F.count_if(F.col("_nth") == 1).alias("vocabulary"), F.sum("count").alias("lang_size"))
    groups = docs.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(size, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["vocabulary", "lang_size", "size"])
    zero = F.coalesce(share(F.lit(0), F.col("size"), F.col("vocabulary")), F.lit(0)).alias("zero")
    groups = staged(groups.select("*", zero), "divergence-groups")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("count"), F.col("size"), F.col("vocabulary")).alias("share"),
        share(F.col("lang_count"), F.col("lang_size"), F.col("vocabulary")).alias("lang_share"),
    )

    pairs = source_distances(shares, groups)
    both = F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("first").alias("second"))))
    pairs = pairs.select("lang", both.alias("_pair"), "distance")
    pairs = pairs.select("lang", F.col("_pair.first").alias("source"), F.col("_pair.second").alias("item"), F.col("distance").alias("value"))
    terms = shares.where("share > lang_share")
    terms = terms.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).select("*", best).select(columns)
    terms = terms.withColumn("part", F.lit("term")).select("*", best).where(F.col("rank") <= MOST_TERMS).select(columns)
    return pairs.unionByName(terms)
