"""From raw documents to packed training sequences, in five stages.

Each stage works on all rows that the one before it kept. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import language, mixing, near_duplicates, packing, personal_data
from clientele.llm.batches import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; texts without a letter go.

    Without a labelled document no language can be learned, and every text with a letter stays.
    """
    samples = language.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, samples)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources weigh 1, 2, 3, 1, 2, 3 and so on by name."""
    mixed = mixing.mix_sources(docs, F.col("rank") % 3 + 1)
    copies = F.sequence(F.lit(1).cast("long"), F.col("copies"))
    return mixed.where("copies > 0").withColumn("_copy", F.explode(copies)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; the ids of each piece are kept."""
    return packing.pack_documents(docs, packing.byte_pair_encoder())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", masked_personal_data),
    ("mixing", mixed_to_targets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
