"""Removing passages that repeat across documents, by sliding spans of sentences.

From every sentence starts a span: the fewest consecutive sentences that have
at least a given number of words together. Spans are hashed and grouped over
the whole corpus. The first occurrence of a repeated span stays; sentences
that any later occurrence covers are removed.
"""

from __future__ import annotations

import re
from itertools import compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import append_columns, quoted, staged
from clientele.llm.hashing import mixed, word_hashes

#: Words that a span of sentences has at least.
SPAN_WORDS = 25

#: Words that a sentence has at most; a longer one is cut where the words themselves say so.
LONGEST_SENTENCE = 12

#: Of so many neighbouring words in a long sentence, the one with the least hash begins a new part. With these
#: lengths any 50 words that two texts share hold a whole span of both, wherever the passage begins and ends.
CUT_WINDOW = 6

# Scripts written without spaces: each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")
# A word and the white space behind it.
WORD = re.compile(rf"(?:[{UNSPACED}]|[^ \t\n\r\f\v{UNSPACED}]++)[ \t\n\r\f\v]*+")
SENTENCE_END = re.compile(r"[.!?][\"')\]]*\s+|[。！？][\"')\]」』）]*\s*|\n\s*")


def part_starts(words: list[str], sentence: np.ndarray) -> np.ndarray:
    """Words that begin a new part of a sentence, given each word's sentence; whether one does depends on its neighbours alone."""
    if len(words) < CUT_WINDOW:
        return np.zeros(0, np.int64)
    plain = " ".join(words).lower().encode("utf-8", "replace").split()
    windows = sliding_window_view(np.fromiter(map(crc32, plain), np.int64, len(words)), CUT_WINDOW)
    least = np.arange(len(windows)) + windows.argmin(axis=1)
    starts = np.unique(least[sentence[: len(windows)] == sentence[CUT_WINDOW - 1 :]])
    return starts[(starts > 0) & (sentence[starts] == sentence[starts - 1])]


def all_sentences(texts: list[str]) -> list[list[str]]:
    """Every text in sentences with the white space behind them; together they are the text."""
    ends = []
    words: list[str] = []  # of long sentences
    counts, behind, text_of = [], [], []
    for i, text in enumerate(texts):
        ends.append([*(m.end() for m in SENTENCE_END.finditer(text)), len(text)])
        for start, end in pairwise([0, *ends[-1]]):
            if end - start > LONGEST_SENTENCE:  # a word has at least one character
                found = WORD.findall(text, start, end)
                if len(found) > LONGEST_SENTENCE:
                    words += found
                    counts.append(len(found))
                    behind.append(end)
                    text_of.append(i)
    if words:
        sentence = np.repeat(np.arange(len(counts)), counts)
        starts = part_starts(words, sentence)
        upto = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        # Words with their white space fill a sentence up to its end.
        before_first = np.array(behind) - upto[np.cumsum(counts) - 1]
        places = before_first[sentence[starts]] + upto[starts - 1]
        for i, place in zip(np.array(text_of)[sentence[starts]].tolist(), places.tolist(), strict=True):
            ends[i].append(place)
    return [
        [text[start:end] for start, end in pairwise([0, *sorted(own)]) if end > start] for text, own in zip(texts, ends, strict=True)
    ]


def sentences(text: str) -> list[str]:
    return all_sentences([text])[0]


def all_spans(texts: list[str], words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and number of sentences of every span, and where each text's spans begin (with the end)."""
    parts, sizes = [], []
    for text, own in zip(texts, all_sentences(texts), strict=True):
        sizes.append(len(own))
        parts += own if text.isascii() else [UNSPACED_CHARACTER.sub(r" \g<0> ", p) for p in own]
    hashes, bounds = word_hashes(parts)
    text_starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    count = np.diff(bounds)
    ends = np.searchsorted(bounds, bounds[:-1] + words, side="left")
    first = np.flatnonzero((ends <= text_starts[text_of + 1]) & (count > 0)) if parts else np.zeros(0, np.int64)
    begins = np.searchsorted(first, text_starts)
    if not len(first):
        return np.zeros(0, np.int64), first, first, begins
    last = ends[first]
    # Sums of words times powers of an odd base, brought to the same power where a span begins.
    powers = np.cumprod(np.full(len(hashes) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(hashes) + 1, pow(0x9E3779B97F4A7C15, -1, 2**64), dtype=np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    content = (sums[bounds[last]] - sums[bounds[first]]) * inverse[bounds[first]]
    hashed = mixed(content + (bounds[last] - bounds[first]).astype(np.uint64)).view(np.int64)
    return hashed, first - text_starts[text_of[first]], last - first, begins


def spans(text: str, words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and number of sentences of every span of one text."""
    return all_spans([text], words)[:3]


SPANS = T.ArrayType(
    T.StructType([T.StructField("hash", T.LongType()), T.StructField("at", T.LongType()), T.StructField("sentences", T.LongType())])
)


def remove_repeated_passages(
    docs: DataFrame, document_id: str = "doc_id", text: str = "text", words: int = SPAN_WORDS
) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, ``n_sentences`` and ``n_removed``.

    The first occurrence is the one in the document with the smallest id, null
    last, and there the earliest. Rows that agree in id and text are the same
    document and are treated alike. Null and empty texts stay as they are, as
    do texts with fewer than ``words`` words. Columns of the added names are
    replaced.
    """
    carried = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    key = F.xxhash64(F.col(quoted(document_id)), F.col(quoted(text)))
    narrow = docs.select(F.col(quoted(document_id)).alias("id"), F.col(quoted(text)).alias("text"), key.alias("key"))
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("sentences", pa.int64())]))

    def find(texts: list[str | None]) -> list[pa.Array]:
        *found, begins = all_spans([t or "" for t in texts], words)
        parts = [pa.array(f.astype(np.int64)) for f in found]
        return [pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.StructArray.from_arrays(parts, names=["hash", "at", "sentences"])).cast(kind)]

    found = append_columns(narrow, "text", T.StructType([T.StructField("spans", SPANS)]), find, ["id", "key"])
    every = staged(found.select("id", "key", F.inline("spans")), "sentence_spans")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "key", "at")
    repeated = staged(
        every.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first != final").drop("final"),
        "repeated_spans",
    )
    later = every.join(repeated, "hash").where(place != F.col("first")).select("key", "at", "sentences").distinct()
    # One number for both, which Python reads several times faster than a struct.
    place_and_length = F.shiftleft("at", 32).bitwiseOR(F.col("sentences"))
    covered = staged(later.groupBy("key").agg(F.collect_list(place_and_length).alias("covered")), "covered_sentences")
    marked = docs.select(*(quoted(c) for c in carried), key.alias("_key")).join(covered.withColumnRenamed("key", "_key"), "_key", "left")

    added = T.StructType(
        [T.StructField(text, T.StringType()), T.StructField("n_sentences", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    def remove(values: list[str | None], spans: list[list[int] | None]) -> list[pa.Array]:
        texts, total, gone = [], [], []
        for value, parts, listed in zip(values, all_sentences([v or "" for v in values]), spans, strict=True):
            total.append(len(parts))
            if not listed:
                texts.append(value)
                gone.append(0)
                continue
            places = np.array(listed, dtype=np.int64)
            at, after = places >> 32, (places >> 32) + (places & 0xFFFFFFFF)
            size = len(parts) + 1
            keep = np.cumsum(np.bincount(at, minlength=size) - np.bincount(after, minlength=size))[:-1] == 0
            texts.append("".join(compress(parts, keep)))
            gone.append(int((~keep).sum()))
        return [pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())]

    out = append_columns(marked, text, added, remove, carried, ["covered"])
    return out.select(*(quoted(c) for c in carried), "n_sentences", "n_removed")
