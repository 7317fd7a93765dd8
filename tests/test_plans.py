"""Plan shape: no Cartesian products or row-at-a-time Python UDFs, pruned scans."""

from __future__ import annotations
from papergraph.plans import corpus, similarity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_clean(plan: str):
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_similarity_plans(spark, sf001):
    _assert_clean(_plan(similarity.lexical_pairs(spark, sf001)))
    _assert_clean(_plan(similarity.similar_edges(spark, sf001, 10)))


def test_current_papers_scan_is_pruned(spark, sf001):
    plan = _plan(corpus.current_papers(spark, sf001))
    assert "authors_parsed" not in plan and "journal_ref" not in plan
