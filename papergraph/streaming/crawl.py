"""Streaming state of the citation crawl, per asked paper, as answers arrive.

Each micro-batch of answers is classified and reduced per paper to partial
state -- answer counts, the latest answer and the set of corpus neighbours
found -- and merged into the versioned state table.  All merges are sums,
maxima and set unions, so the final state does not depend on the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.functions import responses as R
from papergraph.operators.common import semi_join_ids
from papergraph.streaming import state

RESPONSE_SCHEMA = ("fetch_id long, paper_id string, worker string, fetched_at timestamp, "
                   "status int, body string")


def partial_state(answers: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Per paper: attempts, ok and error counts, latest answer, corpus neighbours."""
    classed = answers.withColumn("class", R.response_class(F.col("body")))
    selected = corpus_ids.select(F.col("id").alias("paper_id")).withColumn("__sel", F.lit(True))
    classed = classed.join(selected, "paper_id", "left")
    nbrs = classed.filter((F.col("class") == R.OK) & F.col("__sel").isNotNull()).select(
        "paper_id", F.explode(R.neighbour_ids(F.col("body"))).alias("nb"))
    nbrs = semi_join_ids(nbrs, "nb", corpus_ids).groupBy("paper_id").agg(F.collect_set("nb").alias("nbs"))
    counts = classed.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("class") == R.OK).alias("n_ok"),
        F.count_if(F.col("class") == R.ERROR).alias("n_error"),
        F.max(F.struct("fetched_at", "fetch_id", "class")).alias("last"))
    return counts.join(nbrs, "paper_id", "left").withColumn(
        "nbs", F.coalesce("nbs", F.array().cast("array<string>")))


def merge_state(deltas: DataFrame) -> DataFrame:
    """Merge partial states: sums, the latest answer and the union of neighbour sets."""
    return deltas.groupBy("paper_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("n_ok").alias("n_ok"),
        F.sum("n_error").alias("n_error"), F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("nbs"))).alias("nbs"))


def track_crawl(spark: SparkSession, responses_path: str, corpus_ids: DataFrame, store: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the answer stream to the end of its input; returns the merged state."""
    def run(batch: DataFrame, batch_id: int) -> None:
        state.write_delta(store, "state", batch_id, partial_state(batch, corpus_ids))
        state.commit(spark, store, batch_id)

    stream = state.file_stream(spark, RESPONSE_SCHEMA, responses_path, max_files_per_trigger)
    state.run_to_end(stream, store, run)
    deltas = state.read_deltas(spark, store, "state")
    if deltas is None:
        deltas = partial_state(spark.createDataFrame([], RESPONSE_SCHEMA), corpus_ids)
    return fetch_state_view(merge_state(deltas))


def fetch_state_view(st: DataFrame) -> DataFrame:
    """(paper_id, attempts, n_ok, last_class, last_at, links, pending)."""
    return st.select("paper_id", F.col("attempts").cast("long"), F.col("n_ok").cast("long"),
                     F.col("last.class").alias("last_class"), F.col("last.fetched_at").alias("last_at"),
                     F.size("nbs").cast("long").alias("links"),
                     ((F.col("n_ok") == 0) & (F.col("n_error") == 0)).alias("pending"))
