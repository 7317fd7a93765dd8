"""Nested paper records: corpus papers with authors, categories, date, topic and link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.functions import dates, text

RECORD_COLUMNS = ("id", "title", "authors", "submitter", "category", "date", "year",
                  "Dominant_Topic", "cited_by", "similar_to")
RECORD_SCHEMA = ("id string, title string, authors array<string>, submitter string, "
                 "category array<string>, date date, year int, Dominant_Topic int, "
                 "cited_by array<string>, similar_to array<string>")


def adjacency(edges: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """(id, name): sorted distinct ``member`` values per ``key``."""
    return (edges.select(F.col(key).alias("id"), F.col(member).alias("m")).distinct()
            .groupBy("id").agg(F.array_sort(F.collect_list("m")).alias(name)))


def adjacency_lists(citation_edges: DataFrame, similar_edges: DataFrame) -> DataFrame:
    """(id, kind, members) for 'cited_by' (Sources per Target) and 'similar_to'
    (Targets per Source, one direction as stored)."""
    cited = adjacency(citation_edges, "Target", "Source", "members").withColumn("kind", F.lit("cited_by"))
    similar = adjacency(similar_edges, "Source", "Target", "members").withColumn("kind", F.lit("similar_to"))
    return cited.unionByName(similar).select("id", "kind", "members")


def paper_records(corpus: DataFrame, dominant: DataFrame, citation_edges: DataFrame,
                  similar_edges: DataFrame) -> DataFrame:
    """One record per corpus paper with a dominant topic.

    Link lists are aggregated per paper before they are joined, so the joins
    never multiply rows; a missing list is null.
    """
    base = corpus.join(dominant.select("id", F.col("Dominant_Topic").cast("int")), "id")
    cited = adjacency(citation_edges, "Target", "Source", "cited_by")
    similar = adjacency(similar_edges, "Source", "Target", "similar_to")
    rec = base.join(cited, "id", "left").join(similar, "id", "left")
    return rec.select(
        "id", "title",
        text.split_author_names(F.col("authors")).alias("authors"),
        "submitter",
        text.split_codes_single_space(F.col("category")).alias("category"),
        dates.date_of(F.col("version")).alias("date"),
        F.col("year").cast("int"), "Dominant_Topic", "cited_by", "similar_to")


def link_coverage(corpus: DataFrame, citation_edges: DataFrame, similar_edges: DataFrame) -> DataFrame:
    """One row: papers, papers without each list, edge and node totals of both networks."""
    spark = corpus.sparkSession
    ids = corpus.select("id").distinct()
    cited_ids = citation_edges.select(F.col("Target").alias("id")).distinct()
    similar_ids = similar_edges.select(F.col("Source").alias("id")).distinct()

    def ends(e):
        return e.select(F.explode(F.array("Source", "Target")).alias("id")).distinct().count()

    row = (
        ids.count(),
        ids.join(cited_ids, "id", "left_anti").count(),
        ids.join(similar_ids, "id", "left_anti").count(),
        citation_edges.count(), ends(citation_edges),
        similar_edges.count(), ends(similar_edges),
    )
    return spark.createDataFrame([row], "papers long, without_citations long, without_similar long, "
                                        "citation_edges long, citation_nodes long, similar_edges long, "
                                        "similar_nodes long")
