"""Samples that languages are learned from."""

from __future__ import annotations

from clientele.llm import language


def test_copies_do_not_crowd_out_other_documents(spark):
    texts = [f"made up text number {i}" for i in range(8)]
    rows = [("en", t) for t in texts for _ in range(20)] + [("de", texts[0])]
    samples = language.language_samples(spark.createDataFrame(rows, "lang string, text string"), documents=8)
    assert all(samples["en"].count(t) == 1 for t in texts)
    assert samples["de"] == texts[0]
