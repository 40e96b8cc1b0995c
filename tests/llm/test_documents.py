"""Corpus operators on small made-up tables, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientele.llm import (
    batches,
    embeddings,
    fingerprints,
    language,
    licences,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
)

WORDS = "river stone cloud amber wolf lantern meadow copper violet harbor timber falcon".split()
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, lang_pred int, size string"


def invented(rng: random.Random, n: int) -> str:
    """Made-up prose."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [invented(rng, n) for n in (3, 5, 8, 40, 60, 200, 900)]
    out = [None, "", " \n\t", "One", "12 34", *base, base[3], base[3], base[4].upper()]
    for text in base[3:]:
        for share in (0.01, 0.03, 0.2):
            out.append(" ".join(w if rng.random() > share else "changed" for w in text.split()))
    return [*out, "x" * 50_000, base[6] + " " + base[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with repeated rows, null ids and columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "old", 1, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, texts[9], None, None, None, None, None)], SCHEMA)


def test_packing_is_a_round_trip_with_little_padding(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, packing.byte_pair_encoder(), window=64).collect()
    want = Counter()
    for r in docs.collect():
        want[r.doc_id, np.array([*tokenizer.encode(r.text or "").ids, 0], "<u4").tobytes()] += 1
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    for (key, ids), n in want.items():
        if n == 1 and key is not None:
            assert b"".join(p for _, p in sorted(pieces[key])) == ids
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_decreasing_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, 99) for _ in range(500)]
    places, offsets, opened = packing.best_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(100 - n)
    assert opened == len(rooms) and len(set(zip(places, offsets))) == 500


# Made-up personal data, none of it real.
PLAIN = "Write to a.b+c@mail.example.com, or @x or 10.0.0.300 or 10.20.30.40.50.60.70.80; pay 4111 1111 1111 1111, call +49 (30) 123-4567."
DISGUISED = {
    "mail john dot doe at example dot com now": "john dot doe at example dot com",
    "mail a [at] b.example": "a [at] b.example",
    "jоhn@exаmple.com": "jоhn@exаmple.com",
    "call plus one five five five one two three four five six seven ok": "plus one five five five one two three four five six seven",
    "pay ４１１１ 1111 1111 1111": "４１１１ 1111 1111 1111",
    "pay ٤١١١ ١١١١ ١١١١ ١١١١ now": "٤١١١ ١١١١ ١١١١ ١١١١",
    "mail 𝐛𝐨𝐛@𝐱𝐲.𝐜𝐨𝐦 now": "𝐛𝐨𝐛@𝐱𝐲.𝐜𝐨𝐦",
    "mail bob&commat;x&period;com now": "bob&commat;x&period;com",
}


def test_plain_identifiers_match_their_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(2)
    for text in [PLAIN, *("".join(rng.choices("a1.@- +é", k=40)) for _ in range(3000))]:
        found = personal_data.plain_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in re.finditer(patterns["email"], text)]
        ips = [m.span() for m in re.finditer(patterns["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == ips
    assert Counter(s[0] for s in personal_data.plain_spans(PLAIN)) == {"email": 1, "ip": 2, "card": 1, "phone": 1}


def test_disguised_identifiers_map_back_to_the_source(spark):
    for text, want in DISGUISED.items():
        plain, more = personal_data.find_spans(text)
        assert [text[s:e] for _, s, e in more] == [want]
        assert want not in personal_data.mask(text, plain + more)
    assert personal_data.find_spans("look at example.com; one or two dots at the end dot") == ([], [])
    masked = personal_data.mask_personal_data(spark.createDataFrame([(PLAIN,), (None,)], "text string")).collect()
    assert masked[0].text.startswith("Write to <email>, or @x") and masked[1].text is None


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct().collect()
    sets = {}
    for r in rows:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")]
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label[r.doc_id])


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 100, 341, 700]:
        whole = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for cut in range(size // 4 + 1):
            part = np.delete(whole, rng.choice(len(whole), cut, replace=False))
            shared = set(near_duplicates.bands(len(whole))) & set(near_duplicates.bands(len(part)))
            levels = {b: max(near_duplicates.least_level(s, b) for s in (whole, part)) for b in shared}
            both = [np.concatenate([near_duplicates.signatures(s, b, levels[b]) for b in shared]) for s in (whole, part)]
            assert len(np.intersect1d(*both)), (size, cut)


def test_crowded_sets_meet_through_neighbourhoods():
    rng = np.random.default_rng(8)
    widened = 0
    for size in [3, 4, 7, 20, 90]:
        for _ in range(60):
            # Most shingles lie in a narrow part of the hash range, so few segments are filled.
            spread = np.where(rng.random(size) < 0.6, 2**58, 2**63)
            one = np.unique((rng.random(size) * spread).astype(np.uint64))
            changed = max(0, len(one) // 8)
            other = np.unique(np.concatenate([one[changed:], (rng.random(changed) * 2**63).astype(np.uint64)]))
            if 4 * len(np.intersect1d(one, other)) < 3 * len(np.union1d(one, other)):
                continue
            shared = set(near_duplicates.bands(len(one))) & set(near_duplicates.bands(len(other)))
            levels = {b: max(near_duplicates.least_level(s, b) for s in (one, other)) for b in shared}
            both = [np.concatenate([near_duplicates.signatures(s, b, levels[b]) for b in shared]) for s in (one, other)]
            assert len(np.intersect1d(*both))
            widened += len(both[0]) > len(shared) * (len(one) // 3 + 1)
    assert widened > 20


def test_sketches_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(10)
    sets = []
    for size in [1, 2, 30, 63, 64, 70, 500, 511, 513, 640, 4000]:
        whole = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        sets += [whole, whole[size // 5 :], whole[: size - size // 9], np.unique(np.append(whole[size // 10 :], whole[:1] + np.uint64(1)))]
    sketches = [near_duplicates.parity_sketch(s) for s in sets]
    keys, widths = np.arange(len(sets)), np.array([len(s) for s in sketches])
    sizes = np.array([len(s) for s in sets])
    want = {(a, b) for a in keys for b in keys if a < b and 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))}
    for second in (np.zeros(len(sets), bool), keys % 2 == 1):
        a, b = near_duplicates._possible_pairs(keys, sizes, keys, second, widths, np.concatenate(sketches), 75)
        found = set(zip(a.tolist(), b.tolist(), strict=True))
        assert {p for p in want if not second.any() or second[p[0]] != second[p[1]]} <= found
        assert len(found) < 2 * len(want)


def test_index_rows_and_sketches_are_short():
    shingles = np.unique(np.random.default_rng(5).integers(0, 2**63, 600, dtype=np.uint64))
    band = near_duplicates.bands(len(shingles))[0]
    shown = near_duplicates.signatures(shingles, band, near_duplicates.least_level(shingles, band))
    assert not (shown & np.uint64(0xFFFF)).any() and len(np.unique(shown)) == len(shown)
    assert near_duplicates.parity_sketch(shingles).nbytes * 8 <= 4 * len(shingles)


def test_texts_are_handed_over_a_megabyte_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 400] * 4000})
    parts = list(batches.slices(batch, 0))
    assert sum(p.num_rows for p in parts) == 4000
    assert max(sum(map(len, p["text"].to_pylist())) for p in parts) <= 1.01 * 2**20


def test_edited_copies_join_through_their_original(spark):
    rng = random.Random(12)
    original = [f"w{rng.randint(0, 9999)}" for _ in range(300)]
    copies = [[*original] for _ in range(60)]
    for copy in copies:
        for at in rng.sample(range(300), 7):  # two copies share less than three quarters, a copy and the original more
            copy[at] = f"x{rng.random()}"
    texts = [" ".join(words) for words in [*copies, original]]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 16))
    rows = [base[i % 20] + rng.normal(size=16) * (i % 7) * 0.08 for i in range(300)]
    vectors = [*(v.tolist() for v in rows), rows[0].tolist(), [0.0] * 16, None, [float("nan")] * 16, [None] * 16, []]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), tile=64)
    units = np.array([v if i <= 300 else [0.0] * 16 for i, v in enumerate(vectors)], dtype=float)
    units /= np.maximum(np.linalg.norm(units, axis=1), 1e-300)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(units))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
    want = [(i, int(n), int(c), i == c) for i, (n, c) in enumerate(zip(linked.sum(axis=1), label))]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_repeated_passages_stay_once(spark):
    rng = random.Random(6)
    passage = " ".join(invented(rng, 9).replace(".", "") + "." for _ in range(7))
    clean = [" ".join(f"{w}{i}{j}" for j, w in enumerate(invented(rng, 40).split())) + "." for i in range(4)]
    rows = [(1, f"{clean[0]} {passage}"), (2, f"{clean[1]}\n{passage} {clean[2]}"), (3, clean[3]), (4, None), (5, ""), (3, clean[3])]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == clean[3] and got[4].text is None and got[5].text == ""
    assert got[2].text == f"{clean[1]}\n{clean[2]}" and got[2].n_removed == 7
    for text in [rows[1][1], " a. b\n\n c", "x " * 200, "word" * 9999]:
        assert "".join(repeated_passages.sentences(text)) == text


def test_licences_are_found_in_any_dress(spark):
    mit = "Copyright (c) 2020 A. Nobody\n\n" + licences.MIT.replace(", sublicense,", ", sub-license,").upper()
    rows = [(1, mit), (2, "Some text.\nreleased under the MIT licence\nmore"), (3, "MIT is a university."), (4, None), (5, "")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_digests(spark)).collect()
    assert {(r.doc_id, r.licence, r.line) for r in got} == {(1, "MIT", 0), (2, "MIT", 2)}


def test_language_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    samples = language.language_samples(documents.where("doc_id % 3 != 1"))
    got = language.identify_language(documents.where("doc_id % 3 = 1"), samples)
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()


def test_texts_without_letters_have_no_language(docs):
    got = language.identify_language(docs, {"en": "some river and stone", "xx": "qqq zzz"}).collect()
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1


def test_mix_meets_its_targets(spark, docs):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60), f"s{i % 4}" if i % 9 else None) for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("rank") % 3 + 1)
    sums = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"), F.first("source_size").alias("own")).collect()
    assert all(abs(r.taken - r.target) <= max(2, 0.01 * r.target) and r.most <= 3 and r.target <= 3 * r.own + 1e-6 for r in sums)
    assert abs(sum(r.target for r in sums) - sum(r.own for r in sums)) < 1e-3
    assert mixing.mix_sources(docs, F.lit(1)).count() == docs.count()


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(9)
    one, two = ([f"{w}{rng.randint(0, 99)}" for w in invented(rng, 300).split()] for _ in range(2))
    rows = [(" ".join(one), " ".join(one)), (" ".join(one), " ".join(one[:150] + two[150:])), (" ".join(one), " ".join(two)), (None, ""), ("a b c d e", "A b c d e")]
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprints.anchors(F.col("a")).alias("a"), fingerprints.anchors(F.col("b")).alias("b"))
    near = [r[0] for r in found.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[3] == near[4] == 1 and 0.3 < near[1] < 0.7 and near[2] < 0.1
