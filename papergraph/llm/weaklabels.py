"""Text quality from weak labels.

Heuristic labellers look at a text's measurements and vote good, bad or not at
all.  Expectation-maximisation estimates how often each labeller gives each vote
on good and on bad texts, without any true label.  It runs on the counts of vote
patterns over all texts, of which there are few however many texts there are.
The posterior of each pattern then labels a bounded sample, on which a hashed
linear scorer is trained that scores every text by its words.

Null and blank texts have no words, so only the labellers judge them: they get
the posterior of their votes.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.llm.linear import LinearModel, features, fit, gather_sample, sampled
from papergraph.llm.quality import measurements
from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: Name, condition for the vote "bad", condition for the vote "good"; else no vote.
LABELLERS = (
    ("length", "n_words < 8", "false"),
    ("repetition", "2 * n_repeat_words > n_words", "5 * n_repeat_words < n_words"),
    ("variety", "n_words >= 50 AND 5 * n_distinct < n_words", "2 * n_distinct > n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words", "50 * n_symbols < n_words"),
    ("capitals", "2 * n_capitals > word_chars", "5 * n_capitals < word_chars"),
    ("letters", "100 * n_letters < 88 * word_chars", "100 * n_letters > 93 * word_chars"),
    ("lines", "n_lines >= 4 AND 5 * n_dup_lines > 2 * n_lines", "false"),
)


def estimate(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" per vote pattern, and P(vote | class) per labeller.

    ``patterns`` holds votes 0 (none), 1 (bad) or 2 (good), one column per labeller.
    The start assumes that bad votes are rare on good texts.
    """
    total = counts.sum()
    posterior = np.where((patterns == 1).any(axis=1), 0.05, 0.95)
    chances = np.full((patterns.shape[1], 2, 3), 1 / 3)
    for _ in range(turns):
        weights = np.stack([(1 - posterior) * counts, posterior * counts])
        for j in range(patterns.shape[1]):
            votes = np.stack([np.bincount(patterns[:, j], weights=w, minlength=3) for w in weights]) + 0.01
            chances[j] = votes / votes.sum(axis=1, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (total + 2)
        log = np.log(prior)[:, None] + sum(np.log(chances[j][:, patterns[:, j]]) for j in range(patterns.shape[1]))
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return posterior, chances


def _score(model: LinearModel, blank: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = features(batch["text"])
                found = np.where(np.diff(rows.starts) > 0, model.probability(rows, np.zeros((len(rows), 0))), blank)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "quality"])
    return run


def score_quality(docs: DataFrame, sample_rows: int = 4000, keep_from: float = 0.5, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Quality of every text between 0 and 1, learnt from the labellers' votes alone.

    The scorer is trained on about ``sample_rows`` texts.  Returns the id,
    ``quality`` and ``kept``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    votes = F.lit(0)
    for j, (_, bad, good) in enumerate(LABELLERS):
        votes = votes + F.when(F.expr(bad), 1).when(F.expr(good), 2).otherwise(0) * (3 ** j)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    keys = texts.select("doc_id", F.xxhash64("text").alias("text_key"), measurements(F.col("text")).alias("m"))
    voted = materialize(keys.select("doc_id", "text_key", "m.*").select("doc_id", "text_key", votes.alias("votes")))
    counted = voted.groupBy("votes").count().orderBy("votes").collect()
    codes = np.array([r["votes"] for r in counted], dtype=np.int64)
    patterns = np.stack([codes // 3 ** j % 3 for j in range(len(LABELLERS))], axis=1)
    posterior, _ = estimate(patterns, np.array([r["count"] for r in counted], dtype=float))
    posteriors = dict(zip(codes.tolist(), posterior.tolist()))

    chosen = sampled(voted, "text_key", sample_rows).select(F.col("text_key").alias("wanted"), "votes").distinct()
    sample = texts.where(F.col("text").isNotNull()).join(
        F.broadcast(chosen), F.xxhash64("text") == F.col("wanted")).dropDuplicates(["wanted"])
    rows, labels = gather_sample(sample.select("text", F.array("votes").alias("labels")))
    soft = np.array([posteriors[int(v)] for v in labels[:, 0]]) if len(labels) else np.zeros(0)
    model = fit(rows, np.zeros((len(rows), 0)), soft)

    nothing = spark.range(1).select(measurements(F.lit("")).alias("m")).select("m.*").select(votes.alias("votes"))
    blank = posteriors.get(nothing.first()["votes"], 0.0)
    scored = texts.mapInArrow(_score(model, blank), f"doc_id {kind}, quality double")
    return scored.withColumn("kept", F.col("quality") >= keep_from).withColumnRenamed("doc_id", id_column)
