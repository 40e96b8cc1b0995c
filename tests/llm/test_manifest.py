"""The manifest's digests and witnesses against a plain hash tree built in one list."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clientele.llm.manifest import dataset_manifest, witness_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of nodes, and the neighbours that each meets on its way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
            paths[i] += run[: place % 3] + run[place % 3 + 1 :]
        at = [place // 3 for place in at]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[dict]) -> dict[tuple, tuple]:
    """(id, leaf) -> (subroot, root, digest of the witness)."""
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append((row["doc_id"], leaf(row, row["text"])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[name] = climb([found for _, found in sources[name]])
    root, upper = climb([trees[name][0] for name in names])
    return {
        key: (trees[name][0], root, digest(*path, *above))
        for name, above in zip(names, upper, strict=True)
        for key, path in zip(sources[name], trees[name][1], strict=True)
    }


@pytest.fixture(scope="module")
def rows():
    """A source larger than one block, some small ones, nulls, and rows that differ only in their text."""
    rows = [{"doc_id": i * 7 % 2500, "text": f"line {i}\nend", "lang": "en", "source": "big", "n_chars": i} for i in range(2500)]
    for i, source in enumerate([None, "", "a", "a", "é", "z", "Z", "z", "z", "z"]):
        rows.append({"doc_id": 9000 + i, "text": None if i == 2 else "x\n" * i, "lang": None, "source": source, "n_chars": None})
    rows.append({"doc_id": None, "text": "no id", "lang": "de", "source": "z", "n_chars": 5})
    return rows


def test_manifest_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "old", 1) for r in rows], SCHEMA)
    docs = docs.repartition(5).withColumn("copy", F.replace("text", F.lit("\n"), F.lit("")))
    found = dataset_manifest(docs, received_text="copy").withColumn("proof", witness_digest(F.col("witness"))).collect()
    want, texts = expected(rows), {r["doc_id"]: r["text"] for r in rows}
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof"]) for r in found} == want
    assert len(found) == len(rows)
    for r in found:
        assert r["verified"] == ("\n" not in (texts[r["doc_id"]] or "")) == (r["folded_root"] == r["root"])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_tables(spark, count):
    """No row, a lone leaf that is its own root, and equal rows, each a leaf of its own."""
    docs = spark.createDataFrame([(1, "same", "en", "s", 4, "old", 1)] * count, SCHEMA)
    found = dataset_manifest(docs).collect()
    assert len(found) == count
    one = leaf({"doc_id": 1, "source": "s", "lang": "en", "n_chars": 4}, "same")
    assert {r["root"] for r in found} == ({digest(one, one, one)} if count == 3 else {one} if count else set())
