"""Vectorised hashes of words and word runs, equal on every machine."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20250101)
#: A random odd number per byte value, with A-Z valued like a-z.
BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, and where each text's words start (with the end)."""
    blobs = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(blobs) + b" ", dtype=np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.array([len(b) + 1 for b in blobs], dtype=np.int64)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    letters = data[~white]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(BYTE_VALUES[letters] * powers[place], first)), bounds


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """A hash for every run of ``run`` consecutive words."""
    count = len(words) - run + 1
    out = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(run if count > 0 else 0):
        out = mixed(out + words[k : k + count] * np.uint64(2 * k + 3))
    return out


def shingle_sets(texts: list[str | None], run: int) -> list[np.ndarray]:
    """Sorted distinct run hashes of every text; a shorter text is one run, one without words has none."""
    words, bounds = word_hashes(texts)
    runs = run_hashes(words, run)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= run:
            sets.append(np.unique(runs[a : b - run + 1]))
        else:
            sets.append(run_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets
