"""Language identification by cross-parsing against suffix automata.

For every language a suffix automaton is built from a sample of labelled text.
A document is parsed greedily into the longest phrases that occur in that text;
the language whose text explains the document in the fewest phrases, each
weighted by the logarithm of its text's length, is the most likely one.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.batches import append_columns, quoted

#: Labelled text per language: at most so many documents and letters.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 40_000

#: Symbols of a text that are parsed side by side; a longer text is several such stretches.
STRETCH = 256

UNDETERMINED = "und"

PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        char = chr(c)
        if char.isalpha():
            table[c] = ord(char.lower()[0])
    return table


def letter_codes(text: str) -> np.ndarray:
    return letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions by state and symbol of the smallest automaton of all substrings; -1 where none leads on."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and s not in moves[at]:
            moves[at][s] = state
            at = link[at]
        if at >= 0:
            follow = moves[at][s]
            if length[follow] == length[at] + 1:
                link[state] = follow
            else:
                copy = len(moves)
                moves.append(dict(moves[follow]))
                length.append(length[at] + 1)
                link.append(link[follow])
                while at >= 0 and moves[at].get(s) == follow:
                    moves[at][s] = copy
                    at = link[at]
                link[follow] = link[state] = copy
        last = state
    table = np.full((len(moves), alphabet), -1, dtype=np.int32)
    for state, out in enumerate(moves):
        for s, to in out.items():
            table[state, s] = to
    return table


class CrossParser:
    """Counts, for many texts at once, the phrases that each language's sample parses them into."""

    def __init__(self, samples: dict[str, str]):
        coded = {lang: letter_codes(text) for lang, text in samples.items()}
        known = np.unique(np.concatenate([c[c > 0] for c in coded.values()] or [np.zeros(0, np.uint32)]))
        self.languages = sorted(samples)
        self.symbols = np.ones(0x110000, dtype=np.uint8 if len(known) < 250 else np.uint16)  # 1: a letter of no sample
        self.symbols[0] = 0
        self.symbols[known] = np.arange(2, len(known) + 2)
        self.tables, self.weights, alphabet = [], [], len(known) + 2
        for lang in self.languages:
            table = suffix_automaton(self.squeezed(coded[lang]).tolist(), alphabet)
            start = np.maximum(table[0], 0)
            # A phrase that can't go on ends there, and the next begins with the same symbol: told by the sign.
            self.tables.append(np.where(table >= 0, table, ~start[None, :]).astype(np.int32).ravel())
            self.weights.append(math.log2(len(coded[lang]) + 2))
        self.alphabet = alphabet

    def squeezed(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of a text with each run of other characters as one."""
        symbols = self.symbols[codes]
        keep = symbols != 0
        keep[1:] |= symbols[:-1] != 0
        return symbols[keep]

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Weighted phrases by text and language."""
        counts = [-(-len(t) // STRETCH) for t in texts]
        owner = np.repeat(np.arange(len(texts)), counts)
        lanes = np.zeros((len(owner), STRETCH), dtype=np.int32)
        flat, row = lanes.reshape(-1), 0
        sizes = np.zeros(len(owner), dtype=np.int32)
        for t, n in zip(texts, counts, strict=True):
            flat[row * STRETCH : row * STRETCH + len(t)] = t
            sizes[row : row + n] = STRETCH
            if n:
                sizes[row + n - 1] = len(t) - (n - 1) * STRETCH
            row += n
        order = np.argsort(-sizes, kind="stable")
        columns = np.ascontiguousarray(lanes[order].T)
        active = np.searchsorted(-sizes[order], -np.arange(STRETCH), side="left")
        total = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), dtype=np.int32)
            phrases = np.ones(len(owner), dtype=np.int32)
            for step in range(STRETCH):
                n = active[step]
                if not n:
                    break
                to = table[state[:n] * self.alphabet + columns[step, :n]]
                broken = to >> 31
                phrases[:n] -= broken
                state[:n] = to ^ broken
            total[:, k] = np.bincount(owner[order], weights=phrases, minlength=len(texts)) * self.weights[k]
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        coded = [letter_codes(t) if t else np.zeros(0, np.uint32) for t in texts]
        spoken = [i for i, c in enumerate(coded) if c.any()]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if spoken and self.languages:
            bits = self.bits([self.squeezed(coded[i]) for i in spoken])
            best = bits.argmin(axis=1)
            # The share of the best language if every language's bits count against it, per phrase.
            odds = np.exp2(-(bits - bits.min(axis=1, keepdims=True)) / np.mean(self.weights))
            for i, b, s in zip(spoken, best, 1 / odds.sum(axis=1), strict=True):
                languages[i], scores[i] = self.languages[b], float(s)
        return languages, scores


@lru_cache(maxsize=1)  # workers outlive a job, and a parser takes tens of megabytes
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def language_samples(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    characters: int = SAMPLE_CHARACTERS,
) -> dict[str, str]:
    """Sample text of every label; rows without text or label are left out.

    The sample is bounded by ``documents`` and ``characters`` per language.
    Documents are chosen by a hash of their text, so a rerun chooses the same.
    Copies count as one document, however many there are.
    """
    rows = labelled.select(F.col(quoted(label)).cast("string").alias("lang"), F.col(quoted(text)).alias("text"))
    rows = rows.where("lang IS NOT NULL AND length(text) > 0").withColumn("_order", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("_order")
    different = rows.select("lang", "_order").distinct()
    chosen = different.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= documents).drop("_rank")
    begun = rows.withColumn("text", F.substring("text", 1, characters)).join(F.broadcast(chosen), ["lang", "_order"])
    parts: dict[str, list[str]] = {}
    for r in begun.groupBy("lang", "_order").agg(F.min("text").alias("text")).orderBy("lang", "_order").collect():
        parts.setdefault(r.lang, []).append(r.text)
    share = {lang: max(1, characters // len(texts)) for lang, texts in parts.items()}
    samples = {}
    for lang, texts in parts.items():
        out, room = [], characters
        for i, t in enumerate(sorted(texts, key=len)):
            taken = t[: max(share[lang], room // (len(texts) - i))]
            out.append(taken[:room])
            room -= len(out[-1])
        samples[lang] = " ".join(out)
    return samples


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the share of the best language).

    The whole text is parsed. Texts that are null, empty or without a letter,
    and all texts if there are no samples, get ``und`` with score 0. Equal
    texts get equal results; of tied languages the first by name wins.
    Columns of the added names are replaced.
    """
    frozen = tuple(sorted(samples.items()))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        languages, scores = _parser(frozen).predict(texts)
        return [pa.array(languages, type=pa.string()), pa.array(scores, type=pa.float64())]

    return append_columns(docs, text, PREDICTED, compute, carry)
