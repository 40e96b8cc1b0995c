"""Packing whole documents into as few training sequences as possible.

Best-fit decreasing over the entire corpus: the longest document is placed
first, always into the open sequence with the least sufficient room, which a
segment tree over remaining capacities finds in logarithmic time. Only
documents longer than a sequence are cut.

Where a document goes depends on its length alone, so the packing is worked out
once for the number of documents of every length, however many there are.
Documents of equal length are numbered across the cluster, and their number
tells each one its sequence and offset.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import quoted, slices, staged

SEQUENCE = 2048

#: Token bytes of one batch of pieces.
BATCH_BYTES = 8 << 20

PIECES = "piece int, start long, length long, ids binary, part int, nth long"
PLACES = "length long, first long, next long, sequence long, each long, room long"


class OpenSequences:
    """Open sequences by remaining capacity, as ranges of sequence numbers.

    Every node of the segment tree holds the number of ranges below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.ranges = [0] * (2 * self.leaves)
        self.at: dict[int, list[tuple[int, int]]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.ranges[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.at.setdefault(room, []).append((first, count))
            self._count(room, 1)

    def tightest(self, need: int) -> tuple[int, int, int] | None:
        """Remove a range of the sequences with the least room of at least ``need``: room, first number, count."""
        node = need + self.leaves
        while not self.ranges[node]:
            while node & 1:  # the last child: go on beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.ranges[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.at[room].pop()


def best_fit_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places of documents, given how many have each length.

    A row says that documents ``first`` to ``next`` - 1 of one length lie in the
    sequences from ``sequence`` on, ``each`` in one, from the point where ``room`` is left.
    A document that fits twice into the tightest sequence makes it tighter
    still, so a sequence takes equal documents until there is no room for one more.
    """
    places, opened, sequences = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            found = sequences.tightest(length)
            if found is None:
                needed = -(-left // (capacity // length))
                found = capacity, opened, needed
                opened += needed
            room, first, count = found
            each = room // length
            taken = min(left, each * count)
            full, rest = divmod(taken, each)
            places.append((length, placed, placed + taken, first, each, room))
            sequences.add(room - each * length, first, full)
            if rest:
                sequences.add(room - rest * length, first + full, 1)
            used = full + bool(rest)
            sequences.add(room, first + used, count - used)
            placed += taken
    return places


def _pieces(
    docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], document_id: str, text: str, capacity: int, end_id: int
) -> DataFrame:
    """The ids of all documents in pieces, each with its number among pieces of equal length in its task."""
    narrow = docs.select(F.col(quoted(document_id)).alias("_id"), F.col(quoted(text)).cast("string").alias("_text"))
    schema = T.StructType([narrow.schema["_id"], *T.StructType.fromDDL(PIECES)])
    names, end = schema.fieldNames(), struct.pack("<I", end_id)
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for texts in slices(batch, 1):
                rows: list[tuple] = []
                owners: list[int] = []
                held = 0

                def written(texts=texts, rows=rows, owners=owners) -> pa.RecordBatch:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    return pa.RecordBatch.from_arrays([texts.column(0).take(pa.array(owners)), *columns], names=names)

                for owner, value in enumerate(texts.column(1)):
                    ids = encode(value.as_py() or "") + end
                    total = len(ids) // 4
                    start, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while start < total:
                        length = stop - start
                        rows.append((piece, start, length, ids[4 * start : 4 * stop], part, seen[length]))
                        owners.append(owner)
                        seen[length] += 1
                        held += 4 * length
                        if held > BATCH_BYTES:
                            yield written()
                            rows.clear()
                            owners.clear()
                            held = 0
                        start, stop, piece = stop, stop + capacity, piece + 1
                if rows:
                    yield written()

    return narrow.mapInArrow(run, schema)


def pack_whole_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], bytes]],
    document_id: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE,
    end_id: int = 0,
) -> DataFrame:
    """Documents with their place in sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (its ids
    before the piece), ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` in the sequence. A document is one piece,
    unless it is longer than a sequence; then all its pieces but the first fill
    a sequence each. ``end_id`` closes every document, so an empty or null text
    is a piece of one id. Repeated rows and null ids are packed like any other
    row; an empty table gives no pieces. Other columns are ignored.
    """
    pieces = staged(_pieces(docs, encoder, document_id, text, capacity, end_id), "whole-packing-pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("_pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_shift")
    # One number per possible length: at most ``capacity`` rows.
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(best_fit_places(counts, capacity), PLACES)

    numbered = pieces.join(parts.select("length", "part", shift), ["length", "part"]).withColumn("_n", F.col("nth") + F.col("_shift"))
    # The number of places is bounded by the capacity, not by the corpus.
    found = numbered.join(F.broadcast(places), "length").where("_n >= first AND _n < next")
    place = F.col("_n") - F.col("first")
    return found.select(
        F.col("_id").alias(document_id),
        "piece",
        "start",
        "length",
        "ids",
        (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (capacity - F.col("room") + place % F.col("each") * F.col("length")).alias("offset"),
    )
