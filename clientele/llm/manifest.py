"""A hash tree over a data set, and a witness that ties every row to its root.

Rows of one source form a tree, and the roots of all sources form the tree above
them. Whoever holds the root can check a single row with its witness: the
neighbouring digests on the way up.

Trees grow by appending. A digest joins the open run of its level; when the run
is full, every node in it learns its neighbours, and the digest of the run is
appended one level higher. On a cluster each task grows the subtree of one block
of consecutive rows. The roots of the blocks are then appended to a further
tree in the same way, until one node per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import quoted, staged

#: Nodes that share a parent.
FAN = 3

#: Levels that one task builds: a block holds up to FAN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 7
BLOCK = FAN**BLOCK_LEVELS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row: every field as its length in bytes, a colon and its value, or ``-`` if null."""

    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(
        witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256)
    )


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all neighbours in a witness, from the leaf upwards and left to right."""
    siblings = F.transform(witness, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


class GrowingTree:
    """A hash tree that is appended to, with the partial witness of each of its leaves."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int, int]]] = [[]]

    def append(self, digest: str) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append([])
        self._place(0, (digest, leaf, leaf + 1))

    def _place(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN:
            self._close(level)

    def _close(self, level: int) -> None:
        """Tell the leaves below an open run their neighbours, and append its digest one level higher."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1 :])
            for leaf in range(first, end):
                self.witnesses[leaf].append(siblings)
        parent = sha256("".join(digests).encode()).hexdigest()
        self._place(level + 1, (parent, run[0][1], run[-1][2]))

    def finish(self, height: int) -> str:
        """Close what is still open below ``height`` and return the one digest there."""
        for level in range(height):
            if self.open[level]:
                self._close(level)
        return self.open[height][0][0]


def _height(count: int) -> int:
    """Levels between ``count`` nodes and their root."""
    levels, width = 0, 1
    while width < count:
        levels, width = levels + 1, width * FAN
    return levels


def _grown(nodes: pa.Table) -> tuple[GrowingTree, str, np.ndarray]:
    """The tree of one block, its root and the order of its nodes."""
    order = np.argsort(nodes["index"].to_numpy(), kind="stable")
    tree = GrowingTree()
    for digest in nodes["digest"].take(pa.array(order)).to_pylist():
        tree.append(digest)
    return tree, tree.finish(min(BLOCK_LEVELS, _height(nodes["count"][0].as_py()))), order


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as the nodes of the next tree."""

    def root(block: pa.Table) -> pa.Table:
        _, digest, _ = _grown(block)
        index, count = block["index"][0].as_py() // BLOCK, -(-block["count"][0].as_py() // BLOCK)
        values = {"tree": block["tree"][0].as_py(), "index": index, "count": count, "digest": digest}
        return pa.table({name: [value] for name, value in values.items()})

    narrow = nodes.select("tree", "index", "count", "digest", F.floor(F.col("index") / BLOCK).alias("_block"))
    return narrow.groupBy("tree", "_block").applyInArrow(root, "tree string, index long, count long, digest string")


def _trees(nodes: DataFrame, name: str) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on to one node per tree."""
    rounds = [nodes]
    while len(rounds) == 1 or rounds[-1].where("count > 1").limit(1).count():
        rounds.append(staged(_block_roots(rounds[-1]), name))
    return rounds


def _with_witness(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witness, given the ``witness`` of the root of their block; its other columns are copied."""
    kept, copied = nodes.columns, [c for c in above.columns if c not in ("witness", *nodes.columns)]
    schema = T.StructType([*nodes.schema.fields, *(above.schema[c] for c in copied), T.StructField("witness", WITNESS)])

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.select(kept)
        tree, _, order = _grown(block)
        higher = [(level["before"], level["after"]) for level in root["witness"][0].as_py()]
        witnesses = [own + higher for own in tree.witnesses]
        ends = np.cumsum([0, *map(len, witnesses)], dtype=np.int32)
        siblings = [pa.array([level[side] for w in witnesses for level in w], pa.string()) for side in (0, 1)]
        levels = pa.StructArray.from_arrays(siblings, ["before", "after"])
        out = block.take(pa.array(order))
        for c in copied:
            out = out.append_column(c, pa.array([root[c][0].as_py()] * len(block), pa.string()))
        return out.append_column("witness", pa.ListArray.from_arrays(pa.array(ends), levels))

    below = nodes.withColumn("_block", F.floor(F.col("index") / BLOCK)).groupBy("tree", "_block")
    return below.cogroup(above.groupBy("tree", "index")).applyInArrow(extend, schema)


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their ``index`` within their ``tree`` and the ``count`` of its rows.

    Rows are sorted over the whole cluster. Each sorted part then needs only the
    number of rows that the parts before it hold of a tree, so a tree of any size
    is numbered without a task of its own.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = staged(ranged.withColumn("_at", F.monotonically_increasing_id()), name)
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree",
        "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("count"),
    )
    index = (F.col("_at") + F.col("_shift")).alias("index")
    return ranged.join(parts, ["tree", "_part"]).select(*rows.columns, index, "count")


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str] = COLUMNS,
    source: str = "source",
    document_id: str = "doc_id",
    received_text: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Every row's ``leaf``, the ``subroot`` of its source, the ``root`` of all, and its ``witness``.

    A leaf is the digest of ``columns``. Rows of a source are ordered by
    ``document_id``, null first, rows with the same id by their leaf; equal rows
    are leaves of their own. Sources are ordered by their bytes, null first. An
    empty table gives no rows.

    ``received_text`` names a column with the text of a copy that is to be
    checked. The result then also has ``folded_root``, which that copy leads to,
    and ``verified``, whether this is the root.
    """
    fields = {c: F.col(quoted(c)) for c in columns}
    received = {**fields, text: F.col(quoted(received_text))} if received_text else {}
    leaves = docs.select(
        # A first character keeps a null source apart from an empty one, and before it.
        F.coalesce(F.concat(F.lit("="), F.col(quoted(source)).cast("string")), F.lit("")).alias("tree"),
        F.col(quoted(document_id)).alias("_id"),
        record_digest(*fields.values()).alias("digest"),
        (record_digest(*received.values()) if received else F.lit(None).cast("string")).alias("_received"),
        F.monotonically_increasing_id().alias("_row"),
    )
    leaves = _numbered(staged(leaves, "manifest-leaves"), ["_id", "digest", "_row"], "manifest-order").drop("_row")
    rounds = _trees(leaves, "manifest-sources")

    sources = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("_source"), "digest")
    upper = _trees(_numbered(sources, ["_source"], "manifest-source-order"), "manifest-root")
    above = upper[-1].select("tree", "index", F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    for nodes in reversed(upper[:-1]):
        above = _with_witness(nodes, above)
    above = above.select(
        F.col("_source").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("digest").alias("subroot"), "root", "witness"
    )
    for nodes in reversed(rounds[:-1]):
        above = _with_witness(nodes, above)

    found = above.select(F.col("_id").alias(document_id), F.col("digest").alias("leaf"), "subroot", "root", "witness", "_received")
    if received_text:
        found = found.withColumn("folded_root", folded_root(F.col("_received"), F.col("witness")))
        found = found.withColumn("verified", F.col("folded_root") == F.col("root"))
    return found.drop("_received")
