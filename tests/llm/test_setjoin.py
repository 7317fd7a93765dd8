"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from papergraph.llm import setjoin


def groups(rows, width, percent):
    sets = {}
    for key, text, *_ in rows:
        if key is not None:
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
            sets[key] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and of[a] != of[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((of[a], of[b]))
                of = {i: lo if c == hi else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i]) for i in sets}


def found(table, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.join_similar(table, **options).collect()
            if r.doc_id is not None}


def test_groups_match_all_pairs(docs, doc_rows, no_docs):
    assert found(docs) == groups(doc_rows, 3, 90)
    assert found(docs, width=2, percent=75) == groups(doc_rows, 2, 75)
    assert setjoin.join_similar(docs).count() == len(doc_rows)
    assert setjoin.join_similar(no_docs).count() == 0


@pytest.mark.parametrize("small", [2, 16])
def test_crowded_tiles_lose_no_link(spark, monkeypatch, small):
    monkeypatch.setattr(setjoin, "SMALL_TILE", small)
    rng = np.random.default_rng(3)
    rows = []
    for size in (9, 30, 200):  # made-up copies of one text each, with few to many changed words
        for i in range(50):
            words = [f"b{k}" for k in range(size + rng.integers(0, 3))]
            for at in rng.choice(size, rng.integers(0, 1 + size // 20), replace=False):
                words[at] = f"n{rng.integers(0, 4)}x{at}"
            rows.append((len(rows), " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(table) == groups(rows, 3, 90)


def test_only_the_rarest_shingles_of_a_set_become_rows():
    rng = np.random.default_rng(7)
    uses = rng.integers(1, 50, setjoin.USE_SLOTS)
    sets = [rng.integers(0, 1 << 62, size) for size in (1, 9, 10, 101, 0, 300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sets))), pa.array(sets, pa.list_(pa.int64()))], ["id", "codes"])
    rows = next(setjoin._rarest(uses, 90)(iter([batch]))).to_pandas()
    assert rows.groupby("id").size().to_dict() == {0: 1, 1: 1, 2: 2, 3: 11, 5: 31}
    for i, part in rows.groupby("id"):
        ranked = sorted(sets[i].tolist(), key=lambda code: (uses[code % setjoin.USE_SLOTS], code))
        assert part["code"].tolist() == ranked[:len(part)]
        assert part["after"].tolist() == [len(ranked) - 1 - at for at in range(len(part))]


def test_similar_sets_share_a_tile_and_pass_the_bitmap():
    rng = np.random.default_rng(5)
    for size in (10, 11, 12, 17, 40, 170, 1000):
        for _ in range(60):
            both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            extra = rng.integers(0, size * 10 // 90 + 1)
            a, b = np.sort(both[extra // 2:]), np.sort(both[:size - (extra - extra // 2)])
            if 100 * len(np.intersect1d(a, b)) < 90 * len(both) or np.array_equal(a, b):
                continue
            assert np.intersect1d(*setjoin.tile_keys([a, b], 90)).size
            bits = [np.frombuffer(setjoin.bitmap(x), np.uint8)[None] for x in (a, b)]
            assert setjoin.may_reach(*bits, np.array([len(a)]), np.array([len(b)]), 90).all()
