"""Jobs that run again on the same store take in what arrived since."""

from __future__ import annotations

from pyspark.sql import functions as F
from papergraph.operators import records
from papergraph.operators.papers import select_corpus
from papergraph.plans import citations, graph
from papergraph.plans.similarity import similar_edges
from papergraph.plans.topics import dominant_topics
from papergraph.sources.tables import TABLES, read_table


def _tables(spark, source: str, folder: str, **changed) -> str:
    for name in TABLES:
        df = changed.get(name)
        (read_table(spark, source, name) if df is None else df).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_harvest_takes_in_later_answers(spark, sf0001, scratch):
    answers = read_table(spark, sf0001, "api_responses")
    half = _tables(spark, sf0001, f"{scratch}/half", api_responses=answers.where(F.col("fetch_id") % 2 == 0))
    citations.citation_harvest_job(spark, half, f"{scratch}/store", batch_size=20)
    again = citations.citation_harvest_job(spark, sf0001, f"{scratch}/store", batch_size=20)
    fresh = citations.citation_harvest_job(spark, sf0001, f"{scratch}/fresh", batch_size=20)
    assert _rows(again) == _rows(fresh)


def test_graph_takes_in_records_that_sort_first(spark, sf0001, scratch):
    records = graph.paper_records(spark, sf0001).cache()
    ids = sorted(r.id for r in records.select("id").collect())
    later = records.where(F.col("id") >= ids[len(ids) // 2])
    graph.load_graph(spark, later, f"{scratch}/store", batch_size=3)
    again = graph.load_graph(spark, records, f"{scratch}/store", batch_size=3)
    fresh = graph.load_graph(spark, records, f"{scratch}/fresh", batch_size=3)
    assert _rows(again) == _rows(fresh)


def test_harvest_follows_papers_that_enter_and_leave(spark, sf0001, scratch):
    papers = read_table(spark, sf0001, "paper_meta")
    part = _tables(spark, sf0001, f"{scratch}/part", paper_meta=papers.where(F.crc32(F.col("id").cast("binary")) % 2 == 0))
    fresh = {t: _rows(citations.citation_harvest_job(spark, t, f"{scratch}/fresh{i}", batch_size=20))
             for i, t in enumerate((part, sf0001))}
    assert fresh[part] != fresh[sf0001]
    for tables in (part, sf0001, part, sf0001):
        assert _rows(citations.citation_harvest_job(spark, tables, f"{scratch}/store", batch_size=20)) == fresh[tables]
