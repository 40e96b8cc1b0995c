"""Runnable corpus jobs: each takes the session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import (
    divergence,
    embeddings,
    language,
    licences,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    whole_packing,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """A document's part of an even split, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), packing.byte_pair_encoder())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the undisguised ones."""
    found = personal_data.find_personal_data(table(spark, sf_dir, "documents"), carry=["doc_id"])

    def listed(spans: Column) -> Column:
        """kind:start:end, by kind and then start."""
        order = F.create_map(*(F.lit(x) for i, kind in enumerate(personal_data.KINDS) for x in (kind, i)))
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]], s["start"], s["end"], s["kind"].alias("kind"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(every, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.concat("plain_spans", "disguised_spans")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("plain_spans")), 256).alias("base_sha256"), listed(every).alias("spans")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document freed of passages that an earlier one has."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def licence_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and lines that are the text or notice of a known licence."""
    return licences.scan_licences(table(spark, sf_dir, "documents"), licences.known_digests(spark))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    samples = language.language_samples(docs.where(~held_out))
    found = language.identify_language(docs, samples, carry=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 1, 2, 3, 1, 2, 3 and so on by name."""
    docs = table(spark, sf_dir, "documents")
    mixed = mixing.mix_sources(docs, F.col("rank") % 3 + 1, carry=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def source_word_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the word use of each source lies from that of the others, and the words that mark it."""
    return divergence.source_divergence(table(spark, sf_dir, "documents"))


def whole_document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document lies in as few training sequences of 2,048 tokens as possible."""
    pieces = whole_packing.pack_whole_documents(table(spark, sf_dir, "documents"), packing.byte_pair_encoder())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
