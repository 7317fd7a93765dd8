"""Neighbour lists kept current over several runs, queries on a stored graph, influence, author lists."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from papergraph.operators import citations as C
from papergraph.operators import similarity as S
from papergraph.plans import graph, similarity


def _lists(df):
    return sorted((r.paper, r.neighbour, r.rank) for r in df.collect())


def test_neighbour_store_equals_a_rebuild_after_every_run(spark, scratch, monkeypatch):
    monkeypatch.setattr(similarity, "RUNS_PER_COPY", 3)
    rng = np.random.default_rng(5)
    vectors = {f"p{i:02d}": rng.normal(size=8).tolist() for i in range(24)}
    everyone = sorted(vectors)
    moved = dict(vectors, p03=rng.normal(size=8).tolist())
    runs = [(vectors, everyone[:15]), (vectors, everyone[3:20]), (vectors, everyone[3:20]),  # the same papers twice
            (moved, everyone[:18]), (moved, everyone[5:6]), (moved, everyone)]
    for source, ids in runs:
        now = spark.createDataFrame([(i, source[i]) for i in ids], "id string, embedding array<float>")
        similarity.refresh_neighbour_store(now, scratch, top_k=4)
        assert _lists(similarity.stored_neighbours(spark, scratch)) == _lists(S.nearest_neighbours(now, 4))


def test_a_run_writes_only_changed_lists(spark, scratch):
    angles = {f"p{i:02d}": i * 0.05 for i in range(30)}
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in angles.items()]
    schema = "id string, embedding array<float>"
    similarity.refresh_neighbour_store(spark.createDataFrame(rows[:-1], schema), scratch, top_k=2)
    similarity.refresh_neighbour_store(spark.createDataFrame(rows, schema), scratch, top_k=2)
    written = {r.paper for r in spark.read.parquet(f"{scratch}/lists/run=1").collect()}
    assert "p29" in written and len(written) <= 4


def test_queries_read_the_stored_graph(spark, sf0001, scratch):
    graph.graph_load_job(spark, sf0001, scratch)
    store = f"{scratch}/graph"
    for query in (graph.category_paths, graph.topic_paths, graph.top_submitters, graph.similar_by_keyword,
                  graph.recommend_papers):
        stored, built = query(spark, sf0001, store=store).collect(), query(spark, sf0001).collect()
        assert sorted(map(str, stored)) == sorted(map(str, built)), query.__name__


def test_influence_solves_the_rank_equation(spark):
    papers = [f"p{i}" for i in range(7)]
    links = [("p0", "p1"), ("p0", "p2"), ("p1", "p2"), ("p2", "p0"), ("p3", "p1"), ("p0", "p4"), ("p5", "p5"),
             ("p0", "p4")]
    found = C.citation_influence(spark.createDataFrame([(p, p.upper()) for p in papers], "id string, title string"),
                                 spark.createDataFrame(links, "cited string, citing string")).collect()
    n, cites = len(papers), defaultdict(set)
    for cited, citing in links:
        if cited != citing:
            cites[citing].add(cited)
    matrix = np.full((n, n), 1.0 / n)
    for citing, cited in cites.items():
        matrix[:, papers.index(citing)] = [(p in cited) / len(cited) for p in papers]
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    assert {r.id: r.score for r in found} == pytest.approx(dict(zip(papers, exact)), rel=1e-4)
    assert {r.id: r.citers for r in found} == {"p0": 3, "p1": 1, "p2": 1, "p3": 1, "p4": 0, "p5": 0, "p6": 0}


def test_influence_without_links_is_even(spark):
    found = C.citation_influence(spark.createDataFrame([("a", "A"), ("b", None)], "id string, title string"),
                                 spark.createDataFrame([], "cited string, citing string")).collect()
    assert [r.score for r in found] == [0.5, 0.5]


def test_author_recommendations_sum_over_their_papers(spark):
    papers = spark.createDataFrame([("a", "A", "Ann, Bob"), ("b", "B", "Ann and Ann"), ("c", "C", "Cy"), ("d", "D", "Dee")],
                                   "id string, title string, authors string")
    edges = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.5), ("b", "c", 0.25), ("b", "d", 0.75)],
                                  "Source string, Target string, Weight double")
    found = {(r.author, r.rank): (r.paper_id, r.title, r.score, r.matches)
             for r in S.author_recommendations(papers, edges).collect()}
    assert found == {("Ann", 1): ("c", "C", 0.75, 2), ("Ann", 2): ("d", "D", 0.75, 1),
                     ("Bob", 1): ("b", "B", 0.9, 1), ("Bob", 2): ("c", "C", 0.5, 1),
                     ("Cy", 1): ("a", "A", 0.5, 1), ("Cy", 2): ("b", "B", 0.25, 1),
                     ("Dee", 1): ("b", "B", 0.75, 1)}


def test_influence_ends_where_single_flows_rise_again_and_again(spark):
    papers = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "id string, title string")
    links = spark.createDataFrame([("b", "a"), ("c", "a"), ("a", "b"), ("a", "c")], "cited string, citing string")
    found = {r.id: r.score for r in C.citation_influence(papers, links).collect()}
    a = (1 + 0.85 * 2) / (3 * (1 + 0.85))  # a = 0.05 + 0.85 (b + c), b = c = 0.05 + 0.85 a / 2
    assert abs(found["a"] - a) < 1e-4 and abs(found["b"] - (1 - a) / 2) < 1e-4
