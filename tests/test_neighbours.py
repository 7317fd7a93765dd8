"""The grouped neighbour search against all pairs computed in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from papergraph.operators import similarity as S
from papergraph.operators import vectorgroups

SCHEMA = "id string, embedding array<float>"


def _clusters(spark, n_clusters: int, members: int, spread: float = 0.1):
    """Vectors around random directions, a third of all rows being copies of one vector."""
    rng = np.random.default_rng(5)
    directions = rng.standard_normal((n_clusters, 16))
    rows = np.repeat(directions, members, axis=0) + spread * rng.standard_normal((n_clusters * members, 16))
    rows = np.vstack([rows, np.repeat(rows[:1], len(rows) // 2, axis=0)]).astype(np.float32)
    ids = [f"p{i:04d}" for i in range(len(rows))]
    return ids, rows, spark.createDataFrame([(i, r.tolist()) for i, r in zip(ids, rows)], SCHEMA)


def _brute_force(ids, rows, k):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    score = np.round(unit @ unit.T, 6)
    np.fill_diagonal(score, -np.inf)
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
    return {(ids[r], ids[c], rank + 1) for r, line in enumerate(best) for rank, c in enumerate(line)}


def _found(df):
    return {tuple(r) for r in df.select("paper", "neighbour", "rank").collect()}


def test_exact_search_finds_what_all_pairs_find(spark):
    ids, rows, df = _clusters(spark, 12, 20)
    assert _found(S.nearest_neighbours(df, 7, block_size=20, near=2)) == _brute_force(ids, rows, 7)
    ids, rows, df = _clusters(spark, 12, 20, spread=3.0)  # without clusters the bounds rule out little
    assert _found(S.nearest_neighbours(df, 7, block_size=20, near=2)) == _brute_force(ids, rows, 7)


def test_far_groups_are_not_searched(spark):
    """Per paper, the groups searched hardly grow with the number of groups."""
    visited = []
    for n_clusters in (10, 40):
        _, _, df = _clusters(spark, n_clusters, 20)
        rows, centres = vectorgroups.group_vectors(df, 20, 2)
        found = S._final_top_k(S._search_groups(rows.withColumn("floor", F.lit(-2.0)), rows, 5, 20, 64), 5)
        further = vectorgroups.groups_in_reach(S.with_floor(rows, found, 5), centres, S.group_radii(rows))
        visited.append((further.agg(F.sum(F.size("targets"))).first()[0] or 0) / rows.count())
    assert visited[1] < 4 and visited[1] < 0.1 * 60


def test_searching_near_groups_alone_finds_nine_in_ten(spark):
    ids, rows, df = _clusters(spark, 20, 30, spread=0.5)
    found = {p[:2] for p in _found(S.nearest_neighbours(df, 10, block_size=64, near=4, exact=False))}
    want = {p[:2] for p in _brute_force(ids, rows, 10)}
    assert len(found & want) >= 0.9 * len(want)


def test_few_or_no_vectors(spark):
    assert S.nearest_neighbours(spark.createDataFrame([], SCHEMA), 3).count() == 0
    assert S.nearest_neighbours(spark.createDataFrame([("a", [1.0, 0.0])], SCHEMA), 3).count() == 0


def test_a_search_of_many_groups_brings_back_k_partners_a_paper(spark):
    """What a search brings back does not grow with the number of groups that it looks at."""
    _, _, df = _clusters(spark, 40, 10, spread=3.0)
    rows, centres = vectorgroups.group_vectors(df, 20, 60)
    assert len(centres) == 30
    found = S._search_groups(rows.withColumn("floor", F.lit(-2.0)), rows, 5, 20, 64)
    assert found.groupBy("paper").count().agg(F.max("count"), F.min("count")).first() == (5, 5)


def test_search_for_some_papers_equals_their_part_of_the_whole(spark):
    ids, rows, df = _clusters(spark, 12, 20)
    some = df.where("id LIKE '%7'").select("id")
    found = _found(S.nearest_neighbours(df, 7, block_size=20, near=2, only=some))
    assert found == {row for row in _brute_force(ids, rows, 7) if row[0].endswith("7")}
