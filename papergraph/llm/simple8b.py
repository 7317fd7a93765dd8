"""Simple-8b: whole numbers packed into 64-bit words, in blocks that decode on their own.

The top four bits of a word select how many numbers share its other 60 bits:
60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2 or 1.  Selector 0 is the escape: the
next word is one number of up to 64 bits as it is.  All blocks are packed and
unpacked side by side by array operations.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word, by selector (0: escape).
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64] + [60 // n for n in COUNTS[1:]])
BLOCK = 1024


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, or one more for values that round up to a power of two beyond 2^53."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int8)


def _selectors(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For a word that starts at each place: the selector that packs most numbers before the block ends."""
    widest = _bit_lengths(values)
    best = np.where(widest > 60, 0, 14).astype(np.int8)
    span, run = 1, widest
    largest = {1: widest}
    while span < 60:  # the widest of the next 1, 2, 4, ... numbers
        run = np.concatenate([np.maximum(run[:-span], run[span:]), run[-span:]]) if len(run) > span else run
        span *= 2
        largest[span] = run
    left = ends - np.arange(len(values))
    for selector in range(13, 0, -1):
        n, width = int(COUNTS[selector]), int(WIDTHS[selector])
        half = 1 << (n.bit_length() - 1)
        top = largest[half]
        if n > half:
            top = np.maximum(top, np.concatenate([top[n - half:], np.full(min(n - half, len(top)), 64, np.int8)])[:len(top)])
        best[(top <= width) & (left >= n)] = selector
    return best


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and where each block of ``block`` numbers starts in them (one entry more)."""
    values = values.astype(np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    starts = np.arange(0, len(values), block)
    ends = np.minimum(np.arange(len(values)) // block * block + block, len(values))
    selectors = _selectors(values, ends)
    steps = np.where(selectors == 0, 1, COUNTS[selectors])
    heads, at, limit = np.zeros(len(values), dtype=bool), starts, ends[starts]
    while len(at):  # one word of every block per turn
        heads[at] = True
        at = at + steps[at]
        going = at < limit
        at, limit = at[going], limit[going]
    heads = np.flatnonzero(heads)
    chosen = selectors[heads]
    sizes = np.where(chosen == 0, 2, 1)
    places = np.concatenate([[0], np.cumsum(sizes)])
    words = np.zeros(places[-1], dtype=np.uint64)
    for selector in np.unique(chosen).tolist():
        mine = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[places[mine] + 1] = values[heads[mine]]
            continue
        packed = np.full(len(mine), selector << 60, dtype=np.uint64)
        for k in range(int(COUNTS[selector])):
            packed |= values[heads[mine] + k] << np.uint64(k * int(WIDTHS[selector]))
        words[places[mine]] = packed
    return words, np.append(places[np.searchsorted(heads, starts)], len(words))


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers packed in ``words``, which start at a block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(selectors == 0).tolist():  # a word after an escape is no selector
        if not raw[at]:
            raw[at + 1] = True
    selectors[raw] = 0
    sizes = np.where(raw, 1, COUNTS[selectors])
    places = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint64)
    out[places[raw]] = words[raw]
    for selector in range(1, 15):
        mine = np.flatnonzero(selectors == selector)
        if len(mine):
            width = int(WIDTHS[selector])
            mask = np.uint64((1 << width) - 1)
            for k in range(int(COUNTS[selector])):
                out[places[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    return out
