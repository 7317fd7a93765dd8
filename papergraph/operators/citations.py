"""Citation tables built from stored citation-service answers.

Landmark papers are referenced by a large share of all answers, so every
membership test against the corpus uses a broadcast (size-checked) id set,
and counts per cited paper are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.functions import dates
from papergraph.functions import responses as R
from papergraph.operators.common import materialize, ordered_index, semi_join_ids


def classify_responses(responses: DataFrame) -> DataFrame:
    """(fetch_id, paper_id, worker, class, n_references, n_citations) per answer."""
    cls = R.response_class(F.col("body"))
    lists = R.reference_lists(F.col("body"))
    ok = cls == R.OK
    n_ref = F.when(ok, F.size(lists.getField("references")))
    n_cit = F.when(ok, F.coalesce(F.size(lists.getField("citations")), F.lit(0)))
    return responses.select("fetch_id", "paper_id", "worker", cls.alias("class"),
                            n_ref.cast("int").alias("n_references"),
                            n_cit.cast("int").alias("n_citations"))


def with_class(responses: DataFrame) -> DataFrame:
    return responses.withColumn("class", R.response_class(F.col("body")))


def harvest_links(responses: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Distinct (Source = asked paper, Target = neighbour) over ok answers.

    Both ends must be corpus papers; references and citations are pooled
    (direction is not kept) and self-links stay.
    """
    ok = with_class(responses).filter(F.col("class") == R.OK)
    ok = semi_join_ids(ok, "paper_id", corpus_ids)
    links = ok.select(F.col("paper_id").alias("Source"),
                      F.explode(R.neighbour_ids(F.col("body"))).alias("Target"))
    links = semi_join_ids(links, "Target", corpus_ids)
    return links.distinct()


def directed_links(responses: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Distinct (cited, citing) pairs of corpus papers with true direction."""
    ok = with_class(responses).filter(F.col("class") == R.OK)
    ok = semi_join_ids(ok, "paper_id", corpus_ids)
    refs = ok.select(F.explode(R.reference_ids(F.col("body"))).alias("cited"),
                     F.col("paper_id").alias("citing"))
    cits = ok.select(F.col("paper_id").alias("cited"),
                     F.explode(R.citation_ids(F.col("body"))).alias("citing"))
    both = refs.unionByName(cits)
    both = semi_join_ids(both, "cited", corpus_ids)
    both = semi_join_ids(both, "citing", corpus_ids)
    return both.distinct()


def batch_numbers(corpus_ids: DataFrame, batch_size: int = 1000) -> DataFrame:
    """(id, batch): position among distinct ids in ascending order, div batch_size."""
    ids = corpus_ids.select("id").distinct()
    indexed = ordered_index(ids, [F.col("id")], "__pos")
    return indexed.select("id", (F.col("__pos") / batch_size).cast("int").alias("batch"))


def merge_runs(batch_links: DataFrame) -> DataFrame:
    """Swap to (Source = neighbour, Target = asked paper) and drop repeated pairs."""
    return batch_links.select(F.col("Target").alias("Source"), F.col("Source").alias("Target")).distinct()


def edge_endpoints(edges: DataFrame, a: str = "Source", b: str = "Target") -> DataFrame:
    """Distinct ids at either end of an edge."""
    return edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("id")).distinct()


def network_nodes(corpus: DataFrame, edges: DataFrame, topics: DataFrame | None) -> DataFrame:
    """Corpus papers touching an edge, without abstracts (Id, Label = Id, Title, ...)."""
    touching = corpus.join(edge_endpoints(edges), "id", "left_semi")
    nodes = touching.select(F.col("id").alias("Id"), F.col("id").alias("Label"), F.col("title").alias("Title"),
                            "authors", "submitter", "category", "version", "year")
    if topics is None:
        return nodes
    return nodes.join(topics.select(F.col("id").alias("Id"), F.col("Dominant_Topic").cast("int")), "Id")


def citation_counts(edges: DataFrame) -> DataFrame:
    """(Target, n): edges per Target, largest first."""
    return (edges.groupBy("Target").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("Target")))


def most_cited(directed: DataFrame, corpus: DataFrame, n: int = 100) -> DataFrame:
    """The n papers with the most distinct citers (self-citations excluded)."""
    counts = (directed.filter(F.col("cited") != F.col("citing")).select("cited", "citing").distinct()
              .groupBy("cited").agg(F.count(F.lit(1)).alias("citers")))
    top = counts.orderBy(F.col("citers").desc(), F.col("cited")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("citers").desc(), F.col("cited"))))
    return ranked.join(corpus.select(F.col("id").alias("cited"), "title"), "cited", "left").select(
        F.col("cited").alias("id"), "title", F.col("citers").cast("long"), F.col("rank").cast("int"))


def worklist(corpus_ids: DataFrame, responses: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Corpus papers without an ok or error answer: (id, attempts, batch)."""
    ids = corpus_ids.select("id").distinct()
    classed = with_class(responses)
    per_paper = classed.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("class").isin(R.OK, R.ERROR)).alias("__done"))
    todo = ids.join(per_paper.withColumnRenamed("paper_id", "id"), "id", "left").filter(
        F.coalesce(F.col("__done"), F.lit(0)) == 0)
    todo = todo.select("id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    indexed = ordered_index(todo, [F.col("id")], "__pos")
    return indexed.select("id", "attempts", (F.col("__pos") / batch_size).cast("int").alias("batch"))


def fetch_outcomes_daily(responses: DataFrame) -> DataFrame:
    """(worker, day, class, responses, papers) per UTC day of fetched_at."""
    classed = with_class(responses).withColumn("day", dates.utc_day(F.col("fetched_at")))
    return classed.groupBy("worker", "day", "class").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("paper_id").alias("papers"))


def citation_influence(papers: DataFrame, directed: DataFrame, damping: float = 0.85,
                       precision: float = 5e-5) -> DataFrame:
    """PageRank of ``papers`` (id, title) over ``directed`` (cited, citing), summing to 1.

    A paper that cites none spreads its score evenly, which scales all scores
    alike; so the ranks are the sum of the flows that start with 1 at every
    paper, divided by their total.  Each turn passes the last flow on and is
    stored.  If no paper's flow exceeds ``ratio`` times its last one, that holds for
    all later turns, so the flows still to come sum to less than
    ``ratio / (1 - ratio)`` times this one.  The turns end when that is at most
    ``precision`` of every score.  Where papers cite each other in circles, single flows
    may rise again and again; but all flows together shrink by ``damping`` each turn,
    which bounds what any paper can still gain and ends the turns as well.
    """
    links = materialize(directed.where("cited != citing").select("cited", "citing").distinct())
    cites = links.groupBy("citing").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = materialize(links.join(cites, "citing"))
    state = papers.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("flow"))
    while True:
        passed = (shares.join(state.select(F.col("id").alias("citing"), "flow"), "citing")
                  .groupBy(F.col("cited").alias("id")).agg(F.sum(F.col("flow") * F.col("share")).alias("flow")))
        flow = F.coalesce("flow", F.lit(0.0))
        state = materialize(state.select("id", "total", F.col("flow").alias("before")).join(passed, "id", "left")
                            .select("id", (F.col("total") + flow).alias("total"), flow.alias("flow"), "before"))
        part, ratio, total, flows = state.agg(F.max(F.col("flow") / F.col("total")), F.max(F.try_divide("flow", "before")),
                                              F.sum("total"), F.sum("flow")).first()
        if (not part or (ratio < 1 and part * ratio / (1 - ratio) <= precision)
                or flows * damping / (1 - damping) <= precision):  # every total is 1 at least
            break
    citers = links.groupBy(F.col("cited").alias("id")).agg(F.count(F.lit(1)).alias("citers"))
    return (papers.select("id", "title").join(state, "id").join(citers, "id", "left")
            .select("id", "title", F.coalesce("citers", F.lit(0)).cast("long").alias("citers"),
                    (F.col("total") / F.lit(total)).alias("score")))
