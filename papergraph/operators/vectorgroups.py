"""Groups of vectors that point the same way, and how near a vector can come to a group.

A search that knows a vector's angle to the centre of a group and the group's
radius (its widest angle to the centre) also knows a bound for every member:
no member is nearer than the difference.  Groups that cannot hold a better
partner are left out without looking at their members.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: Centres travel to every task, so their number is bounded; larger groups are searched in pieces.
MAX_GROUPS = 4096
#: Vectors a centre is fitted on, on average.
SAMPLE_PER_GROUP = 32
#: Leeway for rounded scores and for the precision of an angle.
SLACK = 1e-6


def unit_rows(embeddings: pd.Series) -> np.ndarray:
    return _unit(np.vstack(embeddings.to_numpy()))


def unit_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """``unit_rows`` of an Arrow column, without an object for each row."""
    values = embeddings.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return _unit(values.reshape(len(embeddings), -1))


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1))[:, None]


def fit_centres(vectors: DataFrame, n_groups: int, turns: int = 8) -> np.ndarray:
    """Unit centres of at most ``n_groups`` groups, by k-means on a sample.

    The sample holds ``SAMPLE_PER_GROUP`` vectors for each group, picked by a hash
    of their id.  It only decides how well groups fit, never which vectors are found.
    """
    n_groups = min(n_groups, MAX_GROUPS)
    sample = (vectors.orderBy(F.xxhash64("id"), "id").limit(n_groups * SAMPLE_PER_GROUP)
              .select("embedding").toPandas())
    rows = unit_rows(sample["embedding"])
    centres = rows[:n_groups]
    for _ in range(turns if n_groups > 1 else 0):
        nearest = (rows @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(rows[order], starts, axis=0)
        norms = np.sqrt((sums * sums).sum(axis=1))
        moved = centres.copy()
        moved[used[norms > 0]] = sums[norms > 0] / norms[norms > 0, None]
        centres = moved
    return centres


def angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ centres.T, -1.0, 1.0))


def group_vectors(vectors: DataFrame, group_size: int, near: int) -> tuple[DataFrame, np.ndarray]:
    """Deal vectors into groups of about ``group_size``; returns the stored rows and the centres.

    Rows: (id, embedding, group, angle to its centre, targets), where ``targets``
    lists the ``near`` groups with the nearest centres, the row's own first.
    """
    ship_package(vectors.sparkSession)
    stored = materialize(vectors.select("id", "embedding"))
    count = stored.count()
    if count == 0:
        return stored.selectExpr("*", "0 AS group", "0D AS angle", "array(0) AS targets"), np.zeros((0, 0))
    centres = fit_centres(stored, math.ceil(count / group_size))

    def assign(batches):
        for part in batches:
            if len(part):
                away = angles(unit_rows(part["embedding"]), centres)
                order = np.argsort(away, axis=1, kind="stable")[:, :near]
                part["group"] = order[:, 0].astype(np.int32)
                part["angle"] = away[np.arange(len(part)), order[:, 0]]
                part["targets"] = list(order.astype(np.int32))
                yield part

    kind = stored.schema["embedding"].dataType.simpleString()
    schema = f"id string, embedding {kind}, group int, angle double, targets array<int>"
    return materialize(stored.mapInPandas(assign, schema)), centres


def groups_in_reach(rows: DataFrame, centres: np.ndarray, radii: dict[int, float]) -> DataFrame:
    """Replace ``targets`` by the further groups that may hold a partner scoring ``floor`` or more."""
    radius = np.array([radii.get(g, -np.inf) for g in range(len(centres))])

    def reach(batches):
        for part in batches:
            if len(part):
                gap = np.maximum(angles(unit_rows(part["embedding"]), centres) - radius - SLACK, 0.0)
                open_groups = np.cos(np.minimum(gap, np.pi)) + SLACK >= part["floor"].to_numpy()[:, None]
                open_groups[:, np.isinf(radius)] = False
                seen = part["targets"].map(len).to_numpy()
                open_groups[np.repeat(np.arange(len(part)), seen), np.concatenate(part["targets"].to_numpy())] = False
                part["targets"] = [np.flatnonzero(row).astype(np.int32) for row in open_groups]
                yield part

    return rows.mapInPandas(reach, rows.schema).where(F.size("targets") > 0)
