"""Distinct word shingles of texts as sorted 64-bit codes, and MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from papergraph.llm.wordcodes import mix, word_codes

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Per text, the sorted codes of its distinct runs of ``width`` words.

    A text of fewer words, but not none, has one shingle: the whole text.
    """
    words, starts = word_codes(column)
    runs = words
    for k in range(1, width):
        runs = mix(runs[:-1] * _STEP + words[k:]) if len(runs) > 1 else runs[:0]
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = words[a]
            for w in words[a + 1:b]:
                whole = mix(np.array([whole * _STEP + w]))[0]
            sets.append(np.array([whole ^ np.uint64(b - a)]))
        else:
            sets.append(words[:0])
    return sets


def minhashes(sets: list[np.ndarray], count: int, seed: int) -> np.ndarray:
    """The least value of each set under ``count`` random permutations (rows: sets).

    Empty sets get the largest value everywhere.
    """
    factors = np.random.default_rng(seed).integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.full((len(sets), count), 0xFFFFFFFF, dtype=np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if not full:
        return out
    values = np.concatenate([sets[i] for i in full])
    values = (values >> np.uint64(32)).astype(np.uint32)
    cuts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
    least = np.empty((count, len(full)), dtype=np.uint32)
    for k, factor in enumerate(factors):
        least[k] = np.minimum.reduceat(values * factor, cuts)
    out[full] = least.T
    return out


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union, in whole numbers."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
