"""Word codes: 64-bit hashes of all words of a batch of texts in a few array steps.

A word is a run of bytes other than space and the controls ``\\t`` to ``\\r``
(``[^\\x20\\x09-\\x0D]+``), with ``A-Z`` lower-cased.  A word's code is the
polynomial of its bytes under a random byte table, read off two running sums,
so the cost does not depend on the number of words.  Codes are the same in
every task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = 20_240_607
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_EXACT = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
_TABLE = _EXACT.copy()
_TABLE[65:91] = _TABLE[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CHUNK = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _CHUNK)
_INVERSES = _powers(_BASE_INVERSE, _CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space after each, and the start of each text.

    Nulls count as empty texts.  ``starts`` has one more entry than there are texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(column, pa.scalar(b"", pa.large_binary()),
                                                 pa.scalar(b" ", pa.large_binary()))
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    if not len(joined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in bytes that end with a space; ``gaps`` tells the bytes between words."""
    inside = ~gaps[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    return edges[0::2], edges[1::2]


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """The code of each span of ``data``: equal bytes (but for ASCII case, unless ``exact``) give equal codes."""
    table = _EXACT if exact else _TABLE
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = table[data]
    for at in range(0, len(data), _CHUNK):
        part = values[at:at + _CHUNK]
        part *= _POWERS[:len(part)]
    np.cumsum(values, out=sums[1:])
    within = starts % _CHUNK
    codes = (sums[ends] - sums[starts]) * _INVERSES[within]
    # A span over a chunk border restarts its powers there: add the two parts anew.
    for i in np.flatnonzero(starts // _CHUNK != np.maximum(ends - 1, starts) // _CHUNK):
        piece = table[data[starts[i]:ends[i]]]
        codes[i] = (piece * _powers(_BASE, len(piece))).sum(dtype=np.uint64)
    return mix(codes)


def word_codes(column: pa.Array | pa.ChunkedArray, rows: int = 256,
               gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of all texts, and where each text's words start in them.

    ``rows`` texts are taken at a time, as the steps need many times the texts' bytes.
    """
    codes, starts, count = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for at in range(0, len(column), rows):
        data, offsets = text_bytes(column.slice(at, rows))
        firsts, ends = word_spans(data, gaps)
        codes.append(span_codes(data, firsts, ends))
        starts.append(np.searchsorted(firsts, offsets[1:]) + count)
        count += len(firsts)
    return np.concatenate(codes), np.concatenate(starts)


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in order, a place of each, and which one stands at every place.

    Sorting the upper bits with the places below them is several times faster than
    sorting places by codes; that is left for codes that differ in lower bits only.
    """
    low = np.uint64(len(codes).bit_length())
    order = (codes >> low << low) | np.arange(len(codes), dtype=np.uint64)
    order.sort()
    order = (order & np.uint64((1 << int(low)) - 1)).astype(np.int64)
    ranked = codes[order]
    if (ranked[1:] < ranked[:-1]).any():
        order = np.argsort(codes)
        ranked = codes[order]
    new = np.concatenate([np.ones(min(1, len(codes)), bool), ranked[1:] != ranked[:-1]])
    which = np.empty(len(codes), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], order[new], which
