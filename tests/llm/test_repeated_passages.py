"""Repeated passages that begin and end anywhere."""

from __future__ import annotations

import random

import pytest

from clientele.llm import repeated_passages


def prose(rng: random.Random, n: int, ends: float) -> str:
    """Made-up words, of which a share ends a sentence."""
    return " ".join(f"w{rng.randrange(5000)}" + (". " if rng.random() < ends else "") for _ in range(n))


@pytest.mark.parametrize("ends", [0, 0.03, 0.06, 0.1, 0.3])
def test_fifty_shared_words_hold_a_whole_span(ends):
    rng = random.Random(3)
    for _ in range(300):
        passage = prose(rng, 50, ends)
        one, other = (f"{prose(rng, rng.randrange(40), ends)} {passage} {prose(rng, rng.randrange(40), ends)}" for _ in range(2))
        assert "".join(repeated_passages.sentences(one)) == one
        assert set(repeated_passages.spans(one)[0]) & set(repeated_passages.spans(other)[0])


def test_passages_without_spaces_are_removed(spark):
    rng = random.Random(4)
    invented = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage = invented(200)
    texts = [invented(33) + passage + invented(20), invented(50) + passage + invented(31)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert kept[0] == texts[0]
    assert kept[1].startswith(texts[1][:50]) and kept[1].endswith(texts[1][-31:])
    assert len(kept[1]) < 81 + 30


def test_texts_searched_together_have_the_spans_of_each_alone():
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(120), rng.choice([0, 0.1])) for _ in range(40)] + ["", " \n", "一二三。" * 20, "Σ İ\x85" * 30]
    *found, begins = repeated_passages.all_spans(texts)
    for i, text in enumerate(texts):
        alone = repeated_passages.spans(text)
        assert [f[begins[i] : begins[i + 1]].tolist() for f in found] == [f.tolist() for f in alone]
    assert [repeated_passages.sentences(text) for text in texts] == repeated_passages.all_sentences(texts)
