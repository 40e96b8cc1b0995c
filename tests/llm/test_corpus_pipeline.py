"""Stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    texts = ["plain words", "слово", "語", "12 34", " ", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
