"""Ranked search against a plain scorer of every document."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from papergraph.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranking(docs, queries, k=10):
    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, c) for key, c in held if c]
    n, words, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        weights = [(t, floor(1000 * log((2 * n + 2) / (2 * df[t] + 1)))) for t in terms(text)]
        scores = []
        for key, c in held:
            m = 25 + 75 * c.total() * n // words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights)
            scores += [(-score, key is None, key)] if score > 0 else []
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=str_last)[:k], 1)]
    return out


def str_last(row):
    return row[0], row[1], row[2] or 0


@pytest.mark.parametrize("segment_bytes", [8 << 20, 2000])
def test_search_equals_scoring_every_document(spark, docs, doc_rows, segment_bytes):
    queries = [(1, doc_rows[0][1]), (2, "the of Word5 word5 w7É"), (3, ""), (4, None), (5, "no-such-term"),
               *[(10 + i, r[1]) for i, r in enumerate(doc_rows[5:30])], (None, "a b c")]
    index = search.build_index(docs, segment_bytes=segment_bytes)
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"))
    right = ranking([(r[0], r[1]) for r in doc_rows], queries)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, right))


def test_search_of_nothing(spark, docs, no_docs):
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.search(search.build_index(no_docs), queries).count() == 0
    assert search.search(search.build_index(docs), queries.limit(0)).count() == 0
