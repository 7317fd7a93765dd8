"""Jobs over the stored citation-service answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import citations as C
from papergraph.operators.common import materialize
from papergraph.plans.corpus import corpus
from papergraph.plans.topics import dominant_topics
from papergraph.session import run_dir
from papergraph.sources import files, storage
from papergraph.sources.tables import read_table

EDGE_SCHEMA = "Source string, Target string"


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "api_responses")


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored answer labelled ok, error, throttled or malformed, with its list sizes."""
    return C.classify_responses(_responses(spark, tables_dir))


def fetch_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers and distinct papers per worker, UTC day and class: the crawl monitor."""
    return C.fetch_outcomes_daily(_responses(spark, tables_dir))


def citation_worklist(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """Corpus papers without an ok or error answer, with attempts so far and crawl batch."""
    return C.worklist(corpus(spark, tables_dir).select("id"), _responses(spark, tables_dir), batch_size)


def citation_links(spark: SparkSession, tables_dir: str, papers: DataFrame | None = None) -> DataFrame:
    """(Source = asked paper, Target = neighbour) over ok answers, both in the corpus."""
    papers = papers if papers is not None else corpus(spark, tables_dir)
    return C.harvest_links(_responses(spark, tables_dir), papers.select("id"))


def citation_edges(spark: SparkSession, tables_dir: str, papers: DataFrame | None = None) -> DataFrame:
    """Merged citation network: (Source = neighbour, Target = asked paper)."""
    return C.merge_runs(citation_links(spark, tables_dir, papers))


def citation_harvest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         batch_size: int = 1000) -> DataFrame:
    """Per-batch citation links of corpus papers, resumable.

    Links go to ``links/batch=K`` as Source,Target CSV.  ``contents`` keeps a
    fingerprint of each batch's links, written after them, so a rerun writes just the
    batches that are unfinished or whose links changed, be it by new answers or by
    papers that entered or left the corpus.  A batch that lost all its links holds
    one empty line.  The papers still lacking an ok or error answer are written to
    ``worklist``.  Returns the stored links with their batch.
    """
    out_dir = out_dir or run_dir(spark, "citation_harvest")
    ids = corpus(spark, tables_dir).select("id")
    responses = _responses(spark, tables_dir)
    batches = C.batch_numbers(ids, batch_size)
    links = materialize(C.harvest_links(responses, ids).join(batches.withColumnRenamed("id", "Source"), "Source")
                        .select("Source", "Target", F.col("batch").cast("int")))
    content = F.sum(F.xxhash64("Source", "Target").cast("decimal(38,0)")).alias("content")
    contents = materialize(links.groupBy("batch").agg(content))
    due, emptied = contents, None
    if storage.exists(spark, f"{out_dir}/contents"):
        old = spark.read.parquet(f"{out_dir}/contents")
        due = contents.join(old, ["batch", "content"], "left_anti")
        emptied = materialize(old.join(contents, "batch", "left_anti").select("batch"))
    changed = links.join(due.select("batch"), "batch").select("Source", "Target", "batch")
    if emptied is not None:
        none = F.lit(None).cast("string")
        changed = changed.unionByName(emptied.select(none.alias("Source"), none.alias("Target"), "batch"))
    changed = materialize(changed)
    if not changed.isEmpty():
        (changed.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").option("header", True).csv(f"{out_dir}/links"))
        contents.write.mode("overwrite").parquet(f"{out_dir}/contents")
    C.worklist(ids, responses, batch_size).write.mode("overwrite").parquet(f"{out_dir}/worklist")
    return read_links(spark, f"{out_dir}/links")


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """All batch folders of a links store: (Source, Target, batch)."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], "Source string, Target string, batch int")
    return (spark.read.schema("Source string, Target string, batch int").option("header", True)
            .option("basePath", path).csv(path).where("Source IS NOT NULL"))


def citation_network_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         harvest_dirs: list[str] | None = None) -> DataFrame:
    """Merge the stored batch runs into one edge list and export nodes with topics.

    Reads every batch folder of the given harvest runs (by default a fresh
    harvest), swaps Source and Target so Target is the asked paper, drops
    repeated pairs and writes ``edges`` and ``nodes`` as headed CSV.
    """
    out_dir = out_dir or run_dir(spark, "citation_network")
    if harvest_dirs is None:
        harvest_dir = f"{out_dir}/harvest"
        citation_harvest_job(spark, tables_dir, harvest_dir)
        harvest_dirs = [harvest_dir]
    runs = None
    for d in harvest_dirs:
        part = read_links(spark, f"{d}/links").select("Source", "Target")
        runs = part if runs is None else runs.unionByName(part)
    edges = C.merge_runs(runs)
    files.write_csv(edges, f"{out_dir}/edges")
    stored = files.read_csv(spark, f"{out_dir}/edges", EDGE_SCHEMA)
    nodes = C.network_nodes(corpus(spark, tables_dir), stored, dominant_topics(spark, tables_dir))
    files.write_csv(nodes, f"{out_dir}/nodes")
    return stored


def directed_citation_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cited, citing) pairs of corpus papers with true citation direction."""
    return C.directed_links(_responses(spark, tables_dir), corpus(spark, tables_dir).select("id"))


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation neighbours per asked paper in the merged network, largest first."""
    return C.citation_counts(citation_edges(spark, tables_dir))


def most_cited_papers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The corpus papers with most distinct citing corpus papers (self-citations excluded)."""
    papers = corpus(spark, tables_dir)
    directed = C.directed_links(_responses(spark, tables_dir), papers.select("id"))
    return C.most_cited(directed, papers, n)


def network_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus papers touching a citation edge, without abstracts, with their dominant topic."""
    papers = corpus(spark, tables_dir)
    return C.network_nodes(papers, citation_edges(spark, tables_dir, papers), dominant_topics(spark, tables_dir))


def citation_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every corpus paper: citations from influential papers count for more."""
    papers = corpus(spark, tables_dir)
    return C.citation_influence(papers, C.directed_links(_responses(spark, tables_dir), papers.select("id")))
