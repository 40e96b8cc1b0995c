"""Whole-document packing: against placing documents one by one, and back from pieces to texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from clientele.llm.packing import byte_pair_encoder
from clientele.llm.whole_packing import best_fit_places, pack_whole_documents


def one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """The room left in each sequence after best-fit decreasing, trying every open sequence."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return rooms


@pytest.mark.parametrize("seed", range(30))
def test_places_equal_best_fit_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 100])
    lengths = [min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(rng.randint(0, 300))]
    filled = defaultdict(list)
    counts = {n: lengths.count(n) for n in lengths}
    seen = defaultdict(int)
    for length, first, end, sequence, each, room in best_fit_places(counts, capacity):
        assert first == seen[length]
        seen[length] = end
        for i in range(end - first):
            filled[sequence + i // each].append((capacity - room + i % each * length, length))
    assert dict(seen) == counts
    for pieces in filled.values():
        pieces.sort()
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    rooms = [capacity - sum(n for _, n in pieces) for pieces in filled.values()]
    assert sorted(rooms) == sorted(one_by_one(lengths, capacity))


@pytest.fixture(scope="module")
def slow():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_pieces_give_the_documents_back(spark, slow):
    """Nulls, empty and repeated texts, very long runs of one character, and a column named like a result."""
    rng = random.Random(3)
    texts = [None, "", "a", "a", "x " * 5000, " " * 1_000_000, "\n" * 600_000 + "end", "b" * 300_000, "<|endoftext|>"]
    texts += ["".join(rng.choices("river stone\n é", k=rng.randint(0, 900))) for _ in range(300)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(6)
    found = pack_whole_documents(docs, byte_pair_encoder()).toPandas()
    assert (found["ids"].map(len) == 4 * found["length"]).all()
    for key, text, _ in rows:
        mine = found[found["doc_id"].isna() if key is None else found["doc_id"] == key].sort_values("piece")
        ids = np.frombuffer(b"".join(mine["ids"]), dtype="<u4").tolist()
        assert ids == [*slow.encode(text or "", add_special_tokens=False).ids, 0]
        assert mine["piece"].tolist() == list(range(len(mine)))
        assert mine["start"].tolist() == [0, *mine["length"].cumsum()][:-1]
        assert (mine["length"][1:] == 2048).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()][:-1]
        assert sequence["length"].sum() <= 2048
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 2048) + 1
    assert pack_whole_documents(docs.limit(0), byte_pair_encoder()).count() == 0
