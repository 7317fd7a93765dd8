"""Feed-line validation, word-length statistics and approximate quantiles."""

from __future__ import annotations

import datetime as dt

from papergraph.operators import stats


def test_length_stats_in_words(spark):
    docs = spark.createDataFrame([("1", "a b c"), ("2", "  a\nb "), ("3", "")], "id string, abstract string")
    row = stats.length_stats(docs, "abstract", unit="words").first()
    assert (row["n"], row["mean"], row["median"]) == (3, 1.67, 2.0)


def test_approx_quantiles_within_rank_error(spark):
    values = [i * i % 997 for i in range(5000)]
    docs = spark.createDataFrame([(str(i), "x" * v) for i, v in enumerate(values)], "id string, abstract string")
    got = {r["q"]: r["length"] for r in stats.approx_length_quantiles(docs, "abstract", (0.01, 0.5, 0.99)).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q, length in got.items():
        assert length in set(values)
        first = ordered.index(length)
        last = n - 1 - ordered[::-1].index(length)
        assert first - 0.01 * n <= q * n <= last + 1 + 0.01 * n
