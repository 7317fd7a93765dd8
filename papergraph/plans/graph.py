"""Paper records, the property graph and its recommendation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import graph as G
from papergraph.operators import records as REC
from papergraph.operators import stats
from papergraph.operators.common import materialize
from papergraph.operators.papers import select_corpus
from papergraph.plans.citations import citation_edges
from papergraph.plans.corpus import corpus
from papergraph.plans.feeds import current_records_after_feed
from papergraph.plans.graph_store import load_graph, read_graph, refresh_graph
from papergraph.plans.similarity import similar_edges, similar_pairs_refresh
from papergraph.plans.topics import dominant_topics
from papergraph.session import run_dir
from papergraph.sources import files, storage

SEED_PHRASE = "Object Detection"
AFTER_DATE = "2019-01-01"
EXAMPLE_TITLE = "Gated Sparse Graphs for Efficient Deep Learning"


def paper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of corpus papers with a dominant topic (computed, not stored)."""
    papers = corpus(spark, tables_dir)
    return REC.paper_records(papers, dominant_topics(spark, tables_dir),
                             citation_edges(spark, tables_dir, papers),
                             similar_edges(spark, tables_dir, papers=papers))


def paper_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble the records and write them as JSON lines (ISO dates, nulls left out)."""
    out_dir = out_dir or run_dir(spark, "paper_records")
    files.write_json_lines(paper_records(spark, tables_dir), f"{out_dir}/records")
    return files.read_json_lines(spark, f"{out_dir}/records", REC.RECORD_SCHEMA)


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper the sorted citation-neighbour and similar-paper lists."""
    papers = corpus(spark, tables_dir)
    return REC.adjacency_lists(citation_edges(spark, tables_dir, papers),
                               similar_edges(spark, tables_dir, papers=papers))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the assembled paper records."""
    return stats.null_counts(paper_records(spark, tables_dir), list(REC.RECORD_COLUMNS))


def link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers lacking each link list, and edge and node totals of both networks."""
    papers = corpus(spark, tables_dir)
    return REC.link_coverage(papers, materialize(citation_edges(spark, tables_dir, papers)),
                             materialize(similar_edges(spark, tables_dir, papers=papers)))


def _graph(spark: SparkSession, tables_dir: str, store: str | None, similar: bool = False,
           cited: bool = False) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the graph in ``store``, a folder written by ``load_graph``.

    Without a store the graph is built from the tables, with similarity and
    citation edges only if the query follows them.
    """
    if store is not None:
        return read_graph(spark, store)
    papers = corpus(spark, tables_dir)
    none = spark.createDataFrame([], "Source string, Target string")
    records = materialize(REC.paper_records(
        papers, dominant_topics(spark, tables_dir),
        citation_edges(spark, tables_dir, papers) if cited else none,
        similar_edges(spark, tables_dir, papers=papers) if similar else none))
    return materialize(G.graph_vertices(records)), materialize(G.graph_edges(records))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vertices of the paper graph (papers, authors, submitters, categories, topics)."""
    return G.graph_vertices(paper_records(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed edges of the paper graph."""
    return G.graph_edges(paper_records(spark, tables_dir))


def category_paths(spark: SparkSession, tables_dir: str, limit: int = 100, store: str | None = None) -> DataFrame:
    """The first paper-to-category links of the graph, for browsing."""
    return G.category_paths(*_graph(spark, tables_dir, store), limit)


def topic_paths(spark: SparkSession, tables_dir: str, limit: int = 200, store: str | None = None) -> DataFrame:
    """The first paper-to-topic links of the graph, for browsing."""
    return G.topic_paths(*_graph(spark, tables_dir, store), limit)


def top_submitters(spark: SparkSession, tables_dir: str, n: int = 10, store: str | None = None) -> DataFrame:
    """Submitters with most papers in the graph, with their paper ids."""
    return G.top_submitters(_graph(spark, tables_dir, store)[1], n)


def similar_in_topic(spark: SparkSession, tables_dir: str, title: str = EXAMPLE_TITLE, store: str | None = None) -> DataFrame:
    """Papers similar to the paper(s) with this exact title that share its topic."""
    return G.similar_in_topic(*_graph(spark, tables_dir, store, similar=True), title)


def similar_by_keyword(spark: SparkSession, tables_dir: str, text: str = SEED_PHRASE,
                       limit: int = 70, store: str | None = None) -> DataFrame:
    """First (seed, similar paper, category) paths for seeds whose title contains the text."""
    return G.similar_by_keyword(*_graph(spark, tables_dir, store, similar=True), text, limit)


def recent_similar_paths(spark: SparkSession, tables_dir: str, text: str = SEED_PHRASE,
                         after: str = AFTER_DATE, store: str | None = None) -> DataFrame:
    """(author, seed, recent similar paper, category, seed topic) paths for a title phrase."""
    return G.recent_similar_paths(*_graph(spark, tables_dir, store, similar=True), text, after)


def recommend_papers(spark: SparkSession, tables_dir: str, text: str = SEED_PHRASE,
                     after: str = AFTER_DATE, store: str | None = None) -> DataFrame:
    """Recent papers similar to papers whose title holds ``text`` (seed authors,
    citation-neighbour count, topic, categories), newest first."""
    return G.recommend_papers(*_graph(spark, tables_dir, store, similar=True, cited=True), text, after)


def recommend_papers_open(spark: SparkSession, tables_dir: str, text: str = SEED_PHRASE,
                          after: str = AFTER_DATE, store: str | None = None) -> DataFrame:
    """Like ``recommend_papers`` with the similar papers' own authors, keeping
    papers without a citation link."""
    return G.recommend_papers(*_graph(spark, tables_dir, store, similar=True, cited=True), text, after,
                              authors_of="similar", require_citation=False)


def graph_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   batch_size: int = 1000) -> DataFrame:
    """Assemble the records and load them into a graph store; returns its vertices."""
    out_dir = out_dir or run_dir(spark, "graph_store")
    records = paper_records_job(spark, tables_dir, f"{out_dir}/records")
    return load_graph(spark, records, f"{out_dir}/graph", batch_size)


def graph_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored graph up to date with the feed; returns its vertices with their number of edges.

    Starts from the graph that ``graph_load_job`` stored in ``out_dir``, or loads it.  Each
    run takes in the feed lines that arrived since, keeps the lists of similar papers
    current and then replaces the records that changed or left the corpus.
    """
    out_dir = out_dir or run_dir(spark, "graph_store")
    store, lists = f"{out_dir}/graph", f"{out_dir}/similar"
    if not storage.exists(spark, f"{store}/_graphs"):
        graph_load_job(spark, tables_dir, out_dir)
    similar = materialize(similar_pairs_refresh(spark, tables_dir, lists))
    papers = materialize(select_corpus(current_records_after_feed(spark, tables_dir, f"{lists}/feed")))
    records = REC.paper_records(papers, dominant_topics(spark, tables_dir), citation_edges(spark, tables_dir, papers), similar)
    refresh_graph(spark, records, store)
    return G.vertex_degrees(*read_graph(spark, store))
