"""Packing tokenised documents into training sequences of one fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows; what remains is placed, longest first, into the open window with the
least sufficient room. A segment tree over remaining capacities finds that
window in logarithmic time.

Each task packs the documents of its own partition, in buffers of bounded
size, so no text or token is shuffled. Padding arises only in the last few
windows of a buffer.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import quoted, slices

WINDOW = 1024

#: Token bytes of cut remainders that one task holds before it packs them.
BUFFER_BYTES = 32 << 20

#: Words whose ids a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000

PIECES = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SOLID = re.compile(r"\S+")
WIDE_GAP = re.compile(r"\s{3}")
GAP = re.compile(r"\s+")

#: White space longer than this overflows the stack of the fast encoder.
LONGEST_GAP = 100_000


class BytePairEncoder:
    """Ids of a text as little-endian 32-bit integers, by a vocabulary file of ranks.

    The vocabulary never joins characters across the start of a space, unless
    three or more white-space characters meet. All other texts are encoded
    word by word, each with its leading space, and the ids of frequent words
    are remembered. The same vocabulary in the file of another library, with the
    ending ``.json``, encodes texts with extremely long white space.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        self.slow_file, self.slow = os.path.splitext(ranks_file)[0] + ".json", None

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.words: dict[str, bytes] = {}

    def _remember(self, words: list[str]) -> None:
        """Encode many words in one call; the bytes behind each id tell where a word ends."""
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), dtype="<u4")
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = (4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
        data = ids.tobytes()
        self.words.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], strict=True))

    def _ids(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _slow_ids(self, text: str) -> bytes:
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.slow_file)
            self.slow.encode_special_tokens = True  # their names in a text are ordinary text
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if WIDE_GAP.search(text):
            if len(text) > LONGEST_GAP and max(gap.end() - gap.start() for gap in GAP.finditer(text)) > LONGEST_GAP:
                return self._slow_ids(text)
            return self._ids(text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known, (first, *rest) = self.words, text.split(" ")
        new = set(rest).difference(known)
        if new:
            plain = [word for word in new if SOLID.fullmatch(word)]
            if plain:
                self._remember(plain)
            for word in new.difference(plain):
                known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join([known[word] for word in rest])


def byte_pair_encoder(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Callable[[], BytePairEncoder]:
    """A factory that loads the encoder once in each Python worker.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR`` of the worker.
    """

    def load() -> BytePairEncoder:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        if path not in _LOADED:
            _LOADED[path] = BytePairEncoder(path)
        return _LOADED[path]

    return load


_LOADED: dict[str, BytePairEncoder] = {}


class OpenWindows:
    """Open windows by remaining capacity; a segment tree marks capacities in use."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and that room."""
        node = need + self.leaves
        while not self.used[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        sequence = self.at[room].pop()
        if not self.at[room]:
            self.used[node] = 0
            while node > 1 and not (self.used[node] or self.used[node ^ 1]):
                node >>= 1
                self.used[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int], int]:
    """Window number and offset of each length, and the number of windows opened."""
    sequences, offsets, opened = [0] * len(lengths), [0] * len(lengths), 0
    windows = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found = opened, window
            opened += 1
        sequences[i], room = found
        offsets[i] = window - room
        if room > lengths[i]:
            windows.add(sequences[i], room - lengths[i])
    return sequences, offsets, opened


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], bytes]],
    document_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_id: int = 0,
) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. ``end_id`` closes every
    document, so an empty or null text is a piece of one id. Repeated rows and
    null document ids are packed like any other row; an empty table gives no
    pieces. Other columns are ignored.
    """
    narrow = docs.select(F.col(quoted(document_id)).alias("_id"), F.col(quoted(text)).alias("_text"))
    schema = T.StructType([narrow.schema["_id"], *PIECES.fields])
    id_type = pa.int64() if isinstance(narrow.schema["_id"].dataType, T.LongType) else None
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(), TaskContext.get().partitionId() << 40
        full: list[tuple] = []
        rest: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) if pieces else [[] for _ in schema]
            arrays = [pa.array(columns[0], type=id_type or kind)]
            arrays += [pa.array(c, type=pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            places, offsets, opened = best_fit_decreasing([r[2] for r in rest], window)
            for i in range(0, len(rest), 4096):
                yield rows(
                    [(*r, sequence + s, o) for r, s, o in zip(rest[i : i + 4096], places[i:], offsets[i:], strict=False)]
                )
            sequence += opened
            rest.clear()
            held = 0

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for part in slices(batch, 1):
                for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(value or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        length = len(piece) // 4
                        if length == window:
                            full.append((key, start, length, piece, total, sequence, 0))
                            sequence += 1
                        else:
                            rest.append((key, start, length, piece, total))
                            held += len(piece)
                if full:
                    yield rows(full)
                    full.clear()
                if held > BUFFER_BYTES:
                    yield from packed()
        if rest:
            yield from packed()

    return narrow.mapInArrow(run, schema).withColumnRenamed("_id", document_id)
