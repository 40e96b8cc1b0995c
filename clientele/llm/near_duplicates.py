"""Exact Jaccard similarity join of word shingles, by partitions of their universe.

Shingle hashes are cut into equal segments of the hash range. With similarity
3/4 a set of n shingles differs from a partner in at most n/3, so it has to
show segments that tolerate n/3 + 1 differences in all. A segment shown as it is
counts for one: a partner without a difference there meets it. A segment shown
with its one-deletion neighbourhood, that is also without each of its shingles,
counts for two: a partner with a single difference there meets it as well.

The allocation is by cost. A plain segment costs one index row, a neighbourhood
as many as the segment has shingles, so a set shows plain segments first and
neighbourhoods only where it fills too few segments. That reserve lets a band
of sizes have few and full segments, which unrelated sets rarely share.

Sets that meet in a segment are a group; groups with equal members count as one.
All members are first compared with the one that shares most segments with
others, as the original of a family of edited copies does, which joins most
families. Only in groups that still lie in different components are the others
compared, in tiles, by sketches that show most pairs to be too far apart. What is
left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import append_columns, quoted, staged
from clientele.llm.components import connected_components
from clientele.llm.hashing import mixed, shingle_sets

SHINGLE = 5

#: Mean shingles in a segment for the largest sets of a band, where a band has no set that needs more segments.
FILL = 2.6

#: Bits of the sketch that bounds from below how far two sets are apart, for sets that are read again.
FINE_SKETCH = 16384

#: Leading bits by which signatures are told apart. The rest is zero, which the shuffle of the index compresses away;
#: unrelated sets that meet by chance are compared like all others.
SIGNATURE_BITS = 48

#: Members on each side of a tile in which a large group is compared.
TILE = 512


def bands(size: int) -> list[int]:
    """Bands that a set of ``size`` shares with its partners: its octave, and the one below if a partner may lie there."""
    octave = size.bit_length() - 1
    return [octave, octave - 1] if octave and 3 * size < 4 << octave else [octave]


def segments(shingles: np.ndarray, band: int, level: int) -> np.ndarray:
    """The segment of every shingle, ascending like the hashes; each level doubles the number of segments."""
    number = int((8 << band) / 3 / FILL + 1) << level
    return ((shingles >> np.uint64(32)) * np.uint64(min(number, 1 << 31))) >> np.uint64(32)


def filled(shingles: np.ndarray, band: int, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the segments that the set fills, where each begins, and how many shingles it has."""
    segment = segments(shingles, band, level)
    first = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1])
    return segment[first], first, np.diff(first, append=len(shingles))


def least_level(shingles: np.ndarray, band: int) -> int:
    """The coarsest level at which segments and neighbourhoods tolerate a third of the set and one difference more."""
    for level in range(31):
        sizes = filled(shingles, band, level)[2]
        if len(sizes) + np.count_nonzero(sizes > 1) > len(shingles) // 3:
            return level
    return 31


def signatures(shingles: np.ndarray, band: int, level: int) -> np.ndarray:
    """Hashes of the segments that the set shows, then of the neighbourhoods that it needs besides."""
    leading = ~np.uint64((1 << 64 - SIGNATURE_BITS) - 1)
    number, first, sizes = filled(shingles, band, level)
    needed = len(shingles) // 3 + 1
    each = mixed(shingles)
    content = np.add.reduceat(each, first)
    place = mixed(number * np.uint64(64) + np.uint64(band))
    plain = mixed(content + place)[:needed] & leading
    widened = np.flatnonzero(sizes > 1)[: max(0, needed - len(first))]
    if not len(widened):
        return plain
    owner = np.repeat(np.arange(len(first)), sizes)
    left_out = np.flatnonzero(np.isin(owner, widened))
    owner = owner[left_out]
    return np.concatenate([plain, mixed(content[owner] - each[left_out] + place[owner]) & leading])


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate([*lists, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def set_key(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    return int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(len(shingles)))).astype(np.int64)) if len(shingles) else None


def shingle_summary(docs: DataFrame, text: str, carry: list[str], run: int = SHINGLE) -> DataFrame:
    """``n_shingles``, ``set_key`` (equal for equal sets), ``sketch``, and the ``levels`` that each band needs."""
    levels = T.ArrayType(T.StructType([T.StructField("band", T.LongType()), T.StructField("level", T.LongType())]))
    added = T.StructType(
        [
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.LongType()),
            T.StructField("sketch", T.ArrayType(T.LongType())),
            T.StructField("levels", levels),
        ]
    )

    def compute(texts: list[str | None]) -> list[pa.Array]:
        sets = shingle_sets(texts, run)
        keys = [set_key(s) for s in sets]
        need = [[{"band": b, "level": least_level(s, b)} for b in bands(len(s))] if len(s) else [] for s in sets]
        kind = pa.list_(pa.struct([("band", pa.int64()), ("level", pa.int64())]))
        sizes = pa.array([len(s) for s in sets], type=pa.int64())
        return [sizes, pa.array(keys, type=pa.int64()), _long_lists([parity_sketch(s) for s in sets]), pa.array(need, type=kind)]

    return append_columns(docs, text, added, compute, carry)


def parity_sketch(shingles: np.ndarray, bits: int | None = None) -> np.ndarray:
    """For each of ``bits`` buckets of shingles, one bit: whether their number is odd.

    By default there are two to four bits per shingle, so large sets don't fill their sketches. A set's sketch is
    sent to every group that it is compared in, so it is kept short; the finer one follows for the pairs that are
    left. The longest sketches have 65,536 bits; they rule out fewer pairs of still larger sets.
    """
    bits = bits or min(65536, max(256, 2 << len(shingles).bit_length()))
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).view(np.uint64)


def _halved(sketches: np.ndarray) -> np.ndarray:
    """The sketches that the same sets have with half as many bits."""
    half = sketches.shape[-1] // 2
    return sketches[..., :half] ^ sketches[..., half:]


def _possible_pairs(
    keys: np.ndarray, sizes: np.ndarray, components: np.ndarray, second: np.ndarray, widths: np.ndarray, words: np.ndarray, percent: int
) -> tuple:
    """Pairs of a tile in different components that can still be similar.

    Sets differ at least in as many shingles as their sketches differ in bits.
    ``words`` holds all sketches, one after the other, and ``widths`` their
    lengths. Sets of similar size have sketches of one length or its double.
    """
    one_block = not second.any()
    starts = np.cumsum(widths) - widths
    rows = {int(w): np.flatnonzero((widths == w) & (second | one_block)) for w in np.unique(widths)}
    sketches = {w: words[starts[at][:, None] + np.arange(w)] for w, at in rows.items()}
    out = [np.zeros((2, 0), dtype=np.int64)]
    for i in np.flatnonzero(~second):
        width = int(widths[i])
        own = words[starts[i] : starts[i] + width]
        for w in (width // 2, width, 2 * width):
            if w not in rows:
                continue
            others = rows[w]
            fits = (components[others] != components[i]) & (keys[others] != keys[i])
            fits &= 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            if one_block:
                fits &= others > i
            theirs, others = sketches[w][fits], others[fits]
            differing = (_halved(theirs) if w > width else theirs) ^ (_halved(own) if w < width else own)
            apart = np.bitwise_count(differing).sum(axis=1, dtype=np.int64)
            # With s shared and d apart: s + s + d = both sizes, and s >= percent of s + d.
            others = others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])]
            out.append(np.stack([np.full(len(others), i), others]))
    i, j = np.concatenate(out, axis=1)
    return np.minimum(keys[i], keys[j]), np.maximum(keys[i], keys[j])


def _pairs_of_tiles(groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Possible pairs (a, b) of all groups; a large group is compared in tiles of bounded size."""
    group = Window.partitionBy("signature")
    blocks = F.ceil(F.count("*").over(group) / TILE)
    each = groups.withColumn("_blocks", blocks).withColumn("_block", F.pmod(F.xxhash64("set_key"), F.col("_blocks")))
    tiles = each.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).select(
        "signature",
        F.least("_block", "_other").alias("row"),
        F.greatest("_block", "_other").alias("column"),
        "set_key",
        "n_shingles",
        "component",
        (F.col("_block") > F.col("_other")).alias("second"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table, start: int, end: int) -> tuple:
            part = table.slice(start, end - start)
            sketches = part["sketch"].combine_chunks()
            columns = (part[c].to_numpy() for c in ("set_key", "n_shingles", "component", "second"))
            widths = sketches.value_lengths().to_numpy().astype(np.int64)
            return _possible_pairs(*columns, widths, sketches.flatten().to_numpy().view(np.uint64), percent)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            a, b = np.unique(np.concatenate([np.stack(f) for f in found] or [np.zeros((2, 0), np.int64)], axis=1), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([rest[c].to_numpy() for c in ("signature", "row", "column")])
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist()]
            yield batch_of([pairs(rest, x, y) for x, y in zip(cuts, cuts[1:], strict=False)])
            rest = rest.slice(cuts[-1])  # the last tile may go on in the next batch
        if rest is not None and rest.num_rows:
            yield batch_of([pairs(rest, 0, rest.num_rows)])

    key = ["signature", "row", "column"]
    return tiles.join(sketches, "set_key").repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long").distinct()


def _different_groups(groups: DataFrame) -> DataFrame:
    """One of all groups with the same members, with ``weight``: members times groups."""
    members = F.count("*").alias("members"), F.bit_xor("set_key").alias("one"), F.bit_xor(F.xxhash64("set_key")).alias("other")
    same = groups.groupBy("signature").agg(*members).groupBy("members", "one", "other")
    kept = same.agg(F.min("signature").alias("signature"), (F.count("*") * F.col("members")).alias("weight"))
    return groups.join(kept.select("signature", "weight"), "signature")


def _pairs_with_hub(groups: DataFrame, percent: int) -> DataFrame:
    """Possible pairs (a, b) of every member of a group with its hub, the one with the most company in all groups."""
    central = groups.groupBy("set_key", "n_shingles").agg(F.sum("weight").alias("weight"))
    ranked = groups.select("signature", "set_key").join(staged(central, "company"), "set_key")
    hubs = ranked.groupBy("signature").agg(F.max(F.struct("weight", "set_key", "n_shingles")).alias("_hub"))
    sizes = F.col("n_shingles"), F.col("_hub.n_shingles")
    return (
        groups.join(hubs, "signature")
        .where(F.col("_hub.set_key") != F.col("set_key"))
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .select(
            F.least("_hub.set_key", "set_key").alias("a"), F.greatest("_hub.set_key", "set_key").alias("b"), (sizes[0] + sizes[1]).alias("sizes")
        )
        .distinct()
    )


class ShingleStore:
    """Reads the shingles of chosen texts again when pairs are compared exactly.

    A bitmap of fixed size marks the wanted documents, so texts that nobody
    asks for are passed over and no text is shuffled.
    """

    MARKS = 1 << 23

    def __init__(self, docs: DataFrame, classes: DataFrame, run: int):
        self.docs, self.classes, self.run = docs, classes, run

    def of(self, keys: DataFrame) -> DataFrame:
        """``set_key``, ``fine`` sketch and ``shingles`` of at least the sets in ``keys``."""
        place = F.pmod(F.xxhash64("least_id"), F.lit(self.MARKS))
        marks = (
            self.classes.join(keys, "set_key", "left_semi")
            .groupBy(F.bitmap_bucket_number(place + 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
            .collect()
        )
        wanted = np.zeros(self.MARKS, dtype=bool)
        for r in marks:
            bits = np.unpackbits(np.frombuffer(bytes(r.bits), dtype=np.uint8), bitorder="little")
            wanted[(r.bucket - 1) * len(bits) : r.bucket * len(bits)] = bits
        packed, run = np.packbits(wanted).tobytes(), self.run

        def keep(texts: list[str | None], places: list[int]) -> list[pa.Array]:
            chosen = [t if packed[at >> 3] >> (7 - (at & 7)) & 1 else None for t, at in zip(texts, places, strict=True)]
            sets = shingle_sets(chosen, run)
            fine = _long_lists([parity_sketch(s, FINE_SKETCH) if len(s) else s for s in sets])
            return [pa.array([set_key(s) for s in sets], type=pa.int64()), fine, _long_lists(sets)]

        longs = T.ArrayType(T.LongType())
        added = T.StructType([T.StructField("set_key", T.LongType()), T.StructField("fine", longs), T.StructField("shingles", longs)])
        docs = self.docs.withColumn("_place", F.pmod(F.xxhash64("id"), F.lit(self.MARKS)))
        found = append_columns(docs, "text", added, keep, [], ["_place"]).where("set_key IS NOT NULL")
        return staged(found.dropDuplicates(["set_key"]), "sets")


def keyed(name: str) -> T.StructType:
    return T.StructType([T.StructField("set_key", T.LongType()), T.StructField(name, T.ArrayType(T.LongType()))])


def _bits_apart(one: str, other: str) -> Column:
    """Bits in which two sketches differ; one that is twice as long is halved first."""

    def as_short(sketch: str, than: str) -> Column:
        half = F.floor(F.size(sketch) / 2).cast("int")
        halved = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(than), halved).otherwise(F.col(sketch))

    differing = F.zip_with(as_short(one, other), as_short(other, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def _similar(pairs: DataFrame, store: ShingleStore, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets share at least ``percent`` of their union."""
    sets = store.of(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    sketches = sets.select("set_key", F.size("shingles").alias("n"), "fine")
    near = pairs.join(sketches.toDF("b", "_m", "_other"), "b").join(sketches.toDF("a", "_n", "_one"), "a")
    near = near.where((100 + percent) * _bits_apart("_one", "_other") <= (100 - percent) * (F.col("_n") + F.col("_m")))
    near = staged(near.select("a", "b"), "near_pairs")
    whole = sets.select("set_key", "shingles")
    shared = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared
    compared = near.join(whole.toDF("b", "_b"), "b").join(whole.toDF("a", "_a"), "a")
    return compared.where(100 * shared >= percent * union).select("a", "b")


def linked_sets(groups: DataFrame, classes: DataFrame, store: ShingleStore, percent: int) -> DataFrame | None:
    """Components of the sets that meet in ``groups`` (signature, set_key, n_shingles); None without a link."""
    sketches = classes.select("set_key", "sketch")
    one, other = sketches.toDF("a", "_one"), sketches.toDF("b", "_other")
    groups = staged(_different_groups(groups), "groups")
    hubs = _pairs_with_hub(groups, percent).join(one, "a").join(other, "b")
    hubs = staged(hubs.where((100 + percent) * _bits_apart("_one", "_other") <= (100 - percent) * F.col("sizes")).select("a", "b"), "pairs")
    links = staged(_similar(hubs, store, percent), "links")
    components = None if links.isEmpty() else connected_components(links).withColumnRenamed("id", "set_key")

    # Where the members of a group still lie in several components, they are compared with each other too.
    rest = groups.drop("weight")
    if components is None:
        rest = rest.withColumn("component", F.col("set_key"))
    else:
        rest = rest.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    rest = staged(rest, "placed")
    apart = rest.groupBy("signature").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low != _high")
    rest = rest.join(apart.select("signature"), "signature", "left_semi")
    pairs = _pairs_of_tiles(rest, sketches, percent).join(hubs, ["a", "b"], "left_anti")
    found = staged(_similar(staged(pairs, "pairs"), store, percent), "links")
    if found.isEmpty():
        return components
    return connected_components(links.union(found)).withColumnRenamed("id", "set_key")


def near_duplicates(
    docs: DataFrame, document_id: str = "doc_id", text: str = "text", run: int = SHINGLE, percent: int = 75
) -> DataFrame:
    """``document_id``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked if their sets of distinct word runs share at least
    ``percent`` (75 or more) of the union; ``component_id`` is the smallest id
    reachable over links. A text shorter than a run is one run; a null text or
    one without words is linked with nothing and is its own component.
    Repeated rows have equal results. A null id takes part but never names a
    component; a component of null ids alone is null. An empty table gives an
    empty result, and other columns are ignored.
    """
    if percent < 75:
        raise ValueError("the index covers similarities of 75 percent and more")
    narrow = docs.select(F.col(quoted(document_id)).alias("id"), F.col(quoted(text)).alias("text"))
    summary = staged(shingle_summary(narrow, "text", ["id"], run), "shingles")
    classes = staged(
        summary.where("set_key IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("id").alias("least_id"), F.first("sketch").alias("sketch")), "classes"
    )
    needed = summary.select(F.explode("levels").alias("l")).groupBy("l.band").agg(F.max("l.level").alias("level"))
    levels = {r.band: r.level for r in needed.collect()}  # one row per octave of set sizes

    seen: set[int | None] = set()  # each task starts with an empty one

    def sign(texts: list[str | None]) -> list[pa.Array]:
        sets, keys, rows = shingle_sets(texts, run), [], []
        for s in sets:
            key = set_key(s)
            new = len(s) and key not in seen
            seen.add(key)
            keys.append(key)
            rows.append(np.concatenate([signatures(s, b, levels[b]) for b in bands(len(s))]) if new else s[:0])
        return [pa.array(keys, type=pa.int64()), _long_lists(rows)]

    # Copies of a text meet as one, for their keys are equal; a task signs only the first of them.
    index = append_columns(narrow, "text", keyed("signatures"), sign, []).select(F.explode("signatures").alias("signature"), "set_key")
    group = Window.partitionBy("signature")
    meeting = index.withColumn("_low", F.min("set_key").over(group)).withColumn("_high", F.max("set_key").over(group))
    meeting = staged(meeting.where("_low != _high").select("signature", "set_key").distinct(), "meetings")
    groups = staged(meeting.join(classes.select("set_key", "n_shingles"), "set_key"), "groups")
    components = linked_sets(groups, classes, ShingleStore(narrow, classes, run), percent)
    if components is None:
        named = classes.withColumnRenamed("least_id", "component_id")
    else:
        placed = classes.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
        named = staged(placed.join(least, "component").select("set_key", "component_id"), "named")
    return (
        summary.select("id", "n_shingles", "set_key")
        .join(named.select("set_key", "component_id"), "set_key", "left")
        .select(
            F.col("id").alias(document_id),
            "n_shingles",
            F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )
