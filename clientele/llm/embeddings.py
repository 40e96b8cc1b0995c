"""Near-duplicate vectors by cosine, from products of 8-bit codes in tiles.

Each direction is rounded to 8-bit integers. The length of its rounding error
is known, so the product of two codes bounds their cosine from both sides:
only pairs that may reach the threshold are multiplied again in double
precision. Equal vectors are compared once, as one with a number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.config import ensure_checkpoint_dir
from clientele.llm.batches import quoted, staged
from clientele.llm.components import connected_components

#: Vectors on each side of a tile, and rows of a tile that are multiplied at once.
TILE = 4096
ROWS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of unit vectors, their scales, and the lengths of what rounding lost."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Index pairs of unit vectors with a product of at least ``threshold``, a few rows of ``left`` at a time."""
    (a, sa, ea), (b, sb, eb) = quantised(left), quantised(right)
    # Products of codes stay exact in single precision up to 1,040 components; the last term covers longer vectors.
    b32, slack = b.astype(np.float32).T.copy(), 1e-6 + left.shape[1] * 2.0**-22
    for start in range(0, len(a), ROWS):
        rows = slice(start, start + ROWS)
        product = (a[rows].astype(np.float32) @ b32) * sa[rows, None].astype(np.float32) * sb.astype(np.float32)
        # With x = code + error: x y - code(x) code(y) = code(x) error(y) + error(x) y, and y has length 1.
        lost = ea[rows].max()
        bound = lost + eb * (1 + lost) + slack
        i, j = np.nonzero(product >= (threshold - bound).astype(np.float32))
        for part in range(0, len(i), 1 << 18):
            x, y = i[part : part + (1 << 18)] + start, j[part : part + (1 << 18)]
            linked = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            yield x[linked], y[linked]


def _links_of_tile(table: pa.Table, threshold: float) -> pa.Table:
    """For every vector of a tile: links to vectors of the other side, copies counted, and one link towards the smallest id."""
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    second, diagonal = table["second"].to_numpy(zero_copy_only=False), table["diagonal"][0].as_py()
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
    left, right = (np.arange(len(ids)),) * 2 if diagonal else (np.flatnonzero(~second), np.flatnonzero(second))
    links, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
    if len(left) and len(right):
        edges = []
        for x, y in similar_pairs(vectors[left], vectors[right], threshold):
            x, y = left[x], right[y]
            other = x != y
            x, y = x[other], y[other]
            np.add.at(links, x, copies[y])
            if not diagonal:
                np.add.at(links, y, copies[x])
            # Of a row's links only those that join something new are kept.
            while len(x):
                low = np.minimum(label[x], label[y])
                before = label.copy()
                np.minimum.at(label, x, low)
                np.minimum.at(label, y, low)
                if (before == label).all():
                    break
                moved = np.flatnonzero(before != label)
                edges.append((before[moved], label[moved]))
        pairs = np.unique(np.concatenate([np.stack(e, axis=1) for e in edges] or [np.zeros((0, 2), np.int64)]), axis=0)
    else:
        pairs = np.zeros((0, 2), np.int64)
    some = np.flatnonzero(links)
    nothing = np.zeros(len(pairs), dtype=np.int64)
    return pa.table(
        {
            "id": np.concatenate([ids[some], pairs[:, 0]]),
            "links": np.concatenate([links[some], nothing]),
            "to": np.concatenate([ids[some], pairs[:, 1]]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, tile: int = TILE
) -> DataFrame:
    """``vector_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows are linked if the cosine of their vectors is at least ``threshold``;
    ``n_links`` counts a row's links to other rows, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that has it. Vectors that
    are null, empty, zero or not finite are linked with nothing, and neither are
    vectors of different lengths. An empty table gives an empty result. Rows
    are told apart by id: repeated ids with equal vectors count as copies, and a
    null id is never kept unless it has no component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(quoted(vector_id)).cast("long").alias("id"), F.col(quoted(embedding)).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = staged(rows.select("id", F.when(usable, F.col("v")).alias("v")).withColumn("key", F.md5(F.to_json(F.struct("v")))), "vectors")
    classes = staged(
        rows.where("v IS NOT NULL")
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .where("id IS NOT NULL"),
        "directions",
    )
    sizes = classes.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    blocks = max(1, -(-sizes // tile))

    def packed(batches):
        for batch in batches:
            values = batch.column(2).to_pylist()
            units = [np.asarray(v) / np.abs(v).max() for v in values]
            data = [(u / np.linalg.norm(u)).tobytes() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(v) for v in values], pa.int64()), pa.array(data, pa.binary())],
                names=["id", "copies", "length", "vector"],
            )

    units = classes.select("id", "copies", "v").mapInArrow(packed, "id long, copies long, length long, vector binary")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    others = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    tiled = units.withColumn("block", block).withColumn("other", F.explode(others)).select(
        "id", "copies", "length", "vector",
        F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"),
        (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("diagonal"),
    )
    found = staged(
        tiled.groupBy("length", "row", "column").applyInArrow(lambda t: _links_of_tile(t, threshold), "id long, links long, to long"),
        "vector_links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id != to").select("id", "to"))
    named = staged(
        classes.select("key", "id", "copies")
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "named_vectors",
    )
    valid = F.when(F.col("v").isNotNull(), F.col("key"))
    out = rows.select("id", valid.alias("key")).join(named, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(vector_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
