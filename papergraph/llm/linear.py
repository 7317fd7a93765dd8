"""Hashed linear text models: features in a few array steps, a logistic fit on a bounded sample.

Before the fit, each feature is scaled by how clearly it leans to one side in the
sample (the z-score of its labels' sum), and features that may lean by chance are
left out; a few thousand texts then suffice for hundreds of thousands of features.

A text's features are its words, their first five and last three bytes, and
how often a word follows itself, all hashed into ``BUCKETS`` places.  A feature
weighs log(1 + count), and each text is scaled to length 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.llm.wordcodes import span_codes, text_bytes, word_spans
from papergraph.session import ship_package

BUCKETS = 1 << 18


@dataclass
class Rows:
    """Sparse rows: places and values of all features, and where each row starts."""

    places: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.places] * self.values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[:-1][rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Rows(self.places[at], self.values[at], starts)


def features(texts: pa.Array) -> Rows:
    """The feature rows of a batch of texts; null and blank texts have none."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data)
    words = span_codes(data, starts, ends)
    codes = np.concatenate([
        words, span_codes(data, starts, np.minimum(ends, starts + 5)) ^ np.uint64(1 << 63),
        span_codes(data, np.maximum(starts, ends - 3), ends) ^ np.uint64(1 << 62)])
    places = (codes >> np.uint64(46)).astype(np.int64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    places = np.concatenate([places, np.zeros(len(again), np.int64)])
    owner = np.concatenate([owner, owner, owner, owner[again]])
    cells, counts = np.unique(owner * BUCKETS + places, return_counts=True)
    values, rows = np.log1p(counts), cells // BUCKETS
    lengths = np.sqrt(np.bincount(rows, weights=values ** 2, minlength=len(texts)))
    return Rows((cells % BUCKETS).astype(np.int32), (values / lengths[rows]).astype(np.float32),
                np.searchsorted(rows, np.arange(len(texts) + 1)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Weights per feature place, weights of extra dense columns, and the intercept."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def probability(self, rows: Rows, dense: np.ndarray) -> np.ndarray:
        return sigmoid(rows.dot(self.weights) + dense @ self.dense + self.bias)


def leanings(places: np.ndarray, labels: np.ndarray, mean: float, least: float = 3.0) -> np.ndarray:
    """Per feature place, how many standard deviations its labels lie off the mean; 0 below ``least``."""
    counts = np.bincount(places, minlength=BUCKETS)
    excess = np.bincount(places, weights=labels, minlength=BUCKETS) - mean * counts
    found = np.abs(excess) / np.sqrt(mean * (1 - mean) * counts + 1)
    return np.where(found >= least, found, 0.0)


def fit(rows: Rows, dense: np.ndarray, labels: np.ndarray, turns: int = 40, rate: float = 0.5,
        penalty: float = 1e-5) -> LinearModel:
    """Logistic regression on labels between 0 and 1, by whole-sample steps scaled per weight."""
    mean = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = LinearModel(np.zeros(BUCKETS), np.zeros(dense.shape[1]), float(np.log(mean / (1 - mean))))
    if not len(labels):
        return model
    owner = np.repeat(np.arange(len(rows)), np.diff(rows.starts))
    scale = leanings(rows.places, labels[owner], float(mean))
    used = scale[rows.places] > 0
    sizes = np.bincount(owner[used], minlength=len(rows))
    rows = Rows(rows.places[used], rows.values[used] * scale[rows.places[used]], np.concatenate([[0], np.cumsum(sizes)]))
    owner = owner[used]
    seen, seen_dense, seen_bias = np.full(BUCKETS, 1e-12), np.full(dense.shape[1], 1e-12), 1e-12
    for _ in range(turns):
        error = (model.probability(rows, dense) - labels) / len(labels)
        step = np.bincount(rows.places, weights=error[owner] * rows.values, minlength=BUCKETS) + penalty * model.weights
        step_dense, step_bias = error @ dense + penalty * model.dense, error.sum()
        seen, seen_dense, seen_bias = seen + step ** 2, seen_dense + step_dense ** 2, seen_bias + step_bias ** 2
        model.weights -= rate * step / np.sqrt(seen)
        model.dense -= rate * step_dense / np.sqrt(seen_dense)
        model.bias -= rate * float(step_bias / np.sqrt(seen_bias))
    model.weights *= scale
    return model


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            rows = features(batch["text"])
            spans = list(zip(rows.starts.tolist(), rows.starts[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch["labels"], pa.array([rows.places[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([rows.values[a:b].tobytes() for a, b in spans], pa.binary())], ["labels", "places", "values"])


def gather_sample(labelled: DataFrame) -> tuple[Rows, np.ndarray]:
    """Feature rows and labels of a small table (text, labels), in an order that reruns share.

    The caller bounds the number of rows.  Only features reach the driver.
    """
    ship_package(labelled.sparkSession)
    found = labelled.select("text", F.col("labels").cast("array<double>").alias("labels")).mapInArrow(
        _featurize, "labels array<double>, places binary, values binary").collect()
    found.sort(key=lambda r: (bytes(r["places"]), bytes(r["values"]), r["labels"]))
    places = [np.frombuffer(r["places"], np.int32) for r in found]
    values = [np.frombuffer(r["values"], np.float32) for r in found]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int64)
    return (Rows(np.concatenate([*places, np.zeros(0, np.int32)]), np.concatenate([*values, np.zeros(0, np.float32)]), starts),
            np.array([r["labels"] for r in found], dtype=float))


def sampled(df: DataFrame, key: str, rows: int, seed: int = 3) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``; all if there are no more."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < int((1 << 30) * rows / total))
