"""Results remembered for the distinct pieces of many texts, looked up in array steps.

Words repeat, so tokenizing each distinct piece of text once saves most of the
work.  Pieces are known by their 64-bit codes (``wordcodes.span_codes``) in an
open-addressing table, so a whole batch of pieces is looked up at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

_FREE = np.uint64(0)


class Ragged:
    """Rows of numbers of any length, stored one after another."""

    def __init__(self, dtype: type = np.uint32):
        self.starts, self.values, self.rows = np.zeros(1 << 12, np.int64), np.zeros(1 << 14, dtype), 0

    def append(self, rows: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        need, at = self.rows + len(rows) + 1, int(self.starts[self.rows])
        if need > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(need, len(self.starts)), np.int64)])
        ends = at + np.cumsum(lengths)
        end = int(ends[-1]) if len(rows) else at
        if end > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(max(end, len(self.values)), self.values.dtype)])
        self.starts[self.rows + 1:need] = ends
        self.values[at:end] = np.fromiter(chain.from_iterable(rows), self.values.dtype, end - at)
        self.rows += len(rows)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the given rows one after another, and how many each has."""
        starts = self.starts[rows]
        lengths = self.starts[rows + 1] - starts
        starts -= np.cumsum(lengths) - lengths
        where = np.repeat(starts, lengths)
        where += np.arange(len(where))
        return self.values[where], lengths


class Remembered:
    """What ``work`` returns for each distinct piece: one ragged row per column."""

    def __init__(self, work: Callable[[list[bytes]], list[list[list[int]]]], columns: int = 1, most: int = 2_000_000):
        self.work, self.columns, self.most = work, columns, most
        self._forget(0)

    def _forget(self, need: int) -> None:
        size = 1 << (2 * max(self.most, need)).bit_length()
        self.codes, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.tables = [Ragged() for _ in range(self.columns)]

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """The row of each code, or -1."""
        mask = np.uint64(len(self.codes) - 1)
        slots = (codes & mask).astype(np.int64)
        held = self.codes[slots]
        rows = np.where(held == codes, self.places[slots], -1)
        open_ = np.flatnonzero((held != codes) & (held != _FREE))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(mask)
            held = self.codes[slots[open_]]
            hit = held == codes[open_]
            rows[open_[hit]] = self.places[slots[open_[hit]]]
            open_ = open_[~hit & (held != _FREE)]
        return rows

    def _put(self, codes: np.ndarray, first: int) -> None:
        mask = len(self.codes) - 1
        slots, left = (codes & np.uint64(mask)).astype(np.int64), np.arange(len(codes))
        while len(left):
            free = self.codes[slots[left]] == _FREE
            tried = left[free]
            self.codes[slots[tried]] = codes[tried]  # of several pieces for one slot, the last stays
            won = self.codes[slots[tried]] == codes[tried]
            self.places[slots[tried[won]]] = first + tried[won]
            left = np.concatenate([left[~free], tried[~won]])
            slots[left] = (slots[left] + 1) & mask

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The row of each piece ``data[start:end]`` in every table of ``tables``."""
        codes = np.maximum(codes, np.uint64(1))
        rows = self._find(codes)
        for _ in range(2):
            missing = np.flatnonzero(rows < 0)
            if not len(missing):
                break
            new, first = np.unique(codes[missing], return_index=True)
            if self.tables[0].rows + len(new) > len(self.codes) // 2:  # full: begin anew with the pieces at hand
                self._forget(len(np.unique(codes)))
                rows = np.full(len(codes), -1)
                continue
            at, raw = missing[first], data.tobytes()
            found = self.work([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            self._put(new, self.tables[0].rows)
            for table, column in zip(self.tables, found):
                table.append(column)
            rows[missing] = self._find(codes[missing])
        return rows
