"""Hashed term frequencies keep every token count."""

from __future__ import annotations

from papergraph.operators import similarity as S


def test_hashed_counts_sum_to_token_counts(spark):
    docs = spark.createDataFrame([("1", ["model", "graph", "model"]), ("2", []), ("3", ["a"] * 5)],
                                 "id string, tokens array<string>")
    rows = {r["id"]: r for r in S.hashed_term_frequencies(docs, 1 << 18).collect()}
    for pid, n in (("1", 3), ("2", 0), ("3", 5)):
        assert rows[pid]["n_tokens"] == n
        assert sum(rows[pid]["tf"].values) == n
    assert len(rows["1"]["tf"].indices) == 2 and max(rows["1"]["tf"].values) == 2.0
