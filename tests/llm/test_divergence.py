"""Source comparison against a plain count of all words of all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clientele.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int"
SYLLABLES = ["ri", "ver", "STO", "ne", "é", "wolf", "Ä", "um", "łan", "ka"]


def expected(rows) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        documents[lang or ""].update(set(words))
        for group in ((lang or "", source or ""), lang or ""):
            counts[group].update(words)
    out = []
    for group in [g for g in counts if isinstance(g, tuple)]:
        lang, source = group
        terms = [t for t, n in documents[lang].items() if n >= 30]

        def shares(g, terms=terms):
            size = sum(counts[g][t] for t in terms)
            return {t: 1 + 10**9 * (counts[g][t] + 5) // (size + 5 * len(terms)) for t in terms}

        own, whole = shares(group), shares(lang)
        others = [g for g in counts if isinstance(g, tuple) and g[0] == lang and g != group]
        pairs = [(g[1], sum(abs(own[t] - q) for t, q in shares(g).items())) for g in others]
        above = [(t, own[t] - whole[t]) for t in terms if counts[group][t] and own[t] > whole[t]]
        for part, items, most in (("pair", pairs, None), ("term", above, 50)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return out


def test_divergence_equals_a_plain_count(spark):
    """Made-up words with copies across sources, a source without words, nulls and a language without frequent words."""
    rng = random.Random(11)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(150)]
    rows = []
    for i in range(400):
        picked = rng.sample(words, 40) if i % 4 else words[: 10 + i % 40]
        text = rng.choice([" ", "-", "7", "_"]).join(rng.choices(picked, k=rng.randint(0, 120)))
        rows.append((text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "ü", None, ""])))
    rows += [(rows[5][0], "en", s) for s in ("a", "b", "b", "c") for _ in range(20)]
    rows += [("12 34", "en", "digits"), (None, "en", "nothing"), ("one text", "fr", "a"), ("", "fr", "b")]
    docs = spark.createDataFrame([(i, *row, "old", 1) for i, row in enumerate(rows)], SCHEMA).repartition(7)
    found = [tuple(r) for r in source_divergence(docs).collect()]
    assert sorted(found) == sorted(expected(rows))
    assert source_divergence(docs.limit(0)).count() == 0
