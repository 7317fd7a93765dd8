"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from papergraph.llm import neardup
from papergraph.llm.components import connected_components


def _groups(rows, width):
    sets = {}
    for row in rows:
        if row[0] is not None:
            w = (row[1] or "").encode().lower().split()
            sets[row[0]] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lo, hi = sorted((find(a), find(b)))
                parent[hi] = lo
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_match_all_pairs(docs, doc_rows):
    for width in (2, 5):
        found = neardup.near_duplicates(docs, width=width).collect()
        assert len(found) == len(doc_rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == _groups(doc_rows, width)
        assert all(r.kept == (r.component_id == r.doc_id) for r in found if r.doc_id is not None)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "SMALL_BUCKET", 2)
    rng = np.random.default_rng(1)
    base, rows = [f"b{i}" for i in range(100)], []
    for i in range(60):
        words = base.copy()
        for at in rng.choice(100, rng.integers(0, 14), replace=False):
            words[at] = f"n{i}x{at}"
        rows.append((i, " ".join(words)))
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 2)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, a), (1, a), (2, a + " more"), (5, a + " end"), (5, b), (None, c), (None, c), (None, a), (7, None), (8, "")]
    found = neardup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, a), (5, b), (None, c), (7, None), (8, "")], key=str)


def test_empty_table(no_docs):
    assert neardup.near_duplicates(no_docs).count() == 0


def test_least_matches_bounds_the_miss_probability():
    assert neardup.least_matches(32, 0.8, 1e-7) < 0.8 * 32
    assert neardup.least_matches(160, 0.8, 1e-7) > neardup.least_matches(32, 0.8, 1e-7)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
