"""Topic models fitted online: a model learns after every mini-batch of documents, not once a look at all.

The documents lie in blocks, which learn side by side from the same topics, each
from one mini-batch after the other; after a pass over the corpus their topics
are averaged by documents.  A block holds the rows of its own terms only, so
neither the vocabulary nor the corpus passes through one task, and the number of
Spark jobs depends on the passes, not on the mini-batches.  Fitted models are
stored and read like those of ``topicfit``.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.operators import topicfit
from papergraph.operators.common import intermediate_tables, materialize
from papergraph.operators.topicfit import (TopicModel, _add_by_term, _estimate, _expected, _in_blocks, _slices, _totals,
                                           digamma, distinct_documents, documents, unpack)
from papergraph.session import run_dir, ship_package
from papergraph.sources import storage

#: Documents that learn one mini-batch after the other within a pass.
BLOCK_DOCS = 4096
#: A mini-batch moves the topics by (``RATE_OFFSET`` + its number) ** -``RATE_DECAY`` towards what it shows.
RATE_OFFSET, RATE_DECAY = 1024, 0.51
#: The term number of the row that carries the document prior.
PRIOR = -1

document_topics = topicfit.document_topics


def count_vectors(lemmas: DataFrame, terms: list[str], column: str = "lemmas") -> DataFrame:
    """(id, term_id, term, n): counts of ``terms``, numbered in their order; unknown terms are ignored."""
    numbered = lemmas.sparkSession.createDataFrame(list(enumerate(terms)), "term_id int, term string")
    counts = lemmas.select("id", F.explode(column).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    return counts.join(numbered, "term").select("id", "term_id", "term", "n")


def _rates(first: int, count: int) -> np.ndarray:
    return (RATE_OFFSET + first + np.arange(1, count + 1)) ** -RATE_DECAY


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6.0
    z = 1.0 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + sum(1.0 / (x + i) ** 2 for i in range(6))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6.0
    z = 1.0 / (y * y)
    whole = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + (1 / 12 - z * (1 / 360 - z / 1260)) / y
    return whole - sum(np.log(x + i) for i in range(6))


def _moved_prior(alpha: np.ndarray, gamma: np.ndarray, rate: float) -> np.ndarray:
    """The document prior after a Newton step towards the topic weights ``gamma`` of some documents."""
    seen = (digamma(gamma) - digamma(gamma.sum(axis=1))[:, None]).mean(axis=0)
    slope = digamma(alpha.sum()) - digamma(alpha) + seen
    bend = -_trigamma(alpha)
    common = (slope / bend).sum() / (1 / _trigamma(alpha.sum()) + (1 / bend).sum())
    moved = alpha - rate * (slope - common) / bend
    return moved if (moved > 0).all() else alpha


def _first_weights(terms: DataFrame, k: int, seed: int) -> DataFrame:
    def draw(part: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(part["term_id"].to_numpy())
        rows = np.random.default_rng([seed, ids[0] >> 12]).gamma(100.0, 0.01, (len(ids), k))
        return pd.DataFrame({"term_id": ids, "weights": [row.tobytes() for row in rows]})

    return terms.select("term_id").groupBy(F.shiftright("term_id", 12)).applyInPandas(draw, "term_id int, weights binary")


def _pass(docs: DataFrame, used: DataFrame, last: DataFrame, totals: np.ndarray, alpha: np.ndarray,
          sizes: dict[int, int], n_terms: int, batch_docs: int, done: int, seed: int) -> DataFrame:
    """The weights (term_id, weights) and the prior after one more look at every document.

    What a block keeps of the old weights is the same for all terms, so a block
    returns only what it adds, also for terms that other blocks do not hold.
    """
    k, n_docs = len(totals), sum(sizes.values())
    eta = 1 / k

    def learn(docs_part: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        block = int(docs_part["block"].iloc[0])
        docs_part, terms = docs_part.sort_values("key"), terms.sort_values("term_id")
        term_ids, old = terms["term_id"].to_numpy(), unpack(terms["weights"], k) - eta
        added, kept, sums, prior = np.zeros_like(old), 1.0, totals, alpha
        batches = math.ceil(len(docs_part) / batch_docs)
        order = np.random.default_rng([seed, done, block]).permutation(len(docs_part))
        for rate, picked in zip(_rates(done * batches, batches), np.array_split(order, batches)):
            batch = docs_part.iloc[picked]
            ids = np.unique(np.concatenate(batch["terms"].to_numpy()))
            at = np.searchsorted(term_ids, ids)
            beta = np.exp(digamma(eta + kept * (old[at] + added[at])) - digamma(sums))
            shown, gammas = np.zeros_like(beta), []
            for part in _slices(batch, k):
                gamma, theta, place, ratio, lengths = _estimate(part, ids, beta, prior)
                _add_by_term(shown, theta, place, ratio, lengths)
                gammas.append(gamma)
            shown *= beta * (n_docs / len(batch))
            kept *= 1 - rate
            added[at] += rate / kept * shown
            sums = (1 - rate) * sums + rate * (n_terms * eta + shown.sum(axis=0))
            prior = _moved_prior(prior, np.concatenate(gammas), rate)
        share = len(docs_part) / n_docs
        rows = [row.tobytes() for row in share * kept * added] + [(share * prior).tobytes()]
        return pd.DataFrame({"block": block, "term_id": np.append(term_ids, PRIOR), "weights": rows})

    still = 0.0  # the part of the old weights that stays, on average
    for size in sizes.values():
        batches = math.ceil(size / batch_docs)
        still += size / n_docs * np.prod(1 - _rates(done * batches, batches))

    def add(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["term_id", "block"])
        values, old = unpack(part["weights"], k).copy(), part["block"].to_numpy() < 0
        values[old] = eta + still * (values[old] - eta)
        seen, starts = np.unique(part["term_id"].to_numpy(), return_index=True)
        return pd.DataFrame({"term_id": seen, "weights": [row.tobytes() for row in np.add.reduceat(values, starts, axis=0)]})

    schema = "block int, term_id int, weights binary"
    parts = docs.groupBy("block").cogroup(used.join(last, "term_id").groupBy("block")).applyInPandas(learn, schema)
    parts = parts.unionByName(last.select(F.lit(-1).alias("block"), "term_id", "weights"))
    return parts.groupBy(F.shiftright("term_id", 12)).applyInPandas(add, "term_id int, weights binary")


def fit_online(bow: DataFrame, k: int, passes: int = 10, seed: int = 100, batch_docs: int = 100,
               path: str | None = None) -> TopicModel:
    """Online variational inference with a learned document prior on the counts (id, term_id, term, n).

    Each pass reads every document once, in mini-batches of about ``batch_docs``.
    The model is stored under ``path``; ``topicfit.load_topics`` reads it.
    """
    spark = bow.sparkSession
    ship_package(spark)
    path = path or run_dir(spark, "topics_online")
    with intermediate_tables(spark):
        docs = materialize(documents(bow).select(F.col("id").alias("key"), "terms", "counts"))
        terms = materialize(bow.groupBy(F.col("term_id").cast("int").alias("term_id")).agg(F.first("term").alias("term")))
        n_docs, n_terms = docs.count(), terms.count()
        if not n_docs:
            raise ValueError("there is no document with a known term to fit topics on")
        docs, used = _in_blocks(docs, math.ceil(n_docs / BLOCK_DOCS))
        sizes = {r["block"]: r["count"] for r in docs.groupBy("block").count().collect()}
        weights, alpha = materialize(_first_weights(terms, k, seed)), np.full(k, 1 / k)
        for done in range(passes):
            totals = _totals(weights, k)
            learnt = materialize(_pass(docs, used, weights, totals, alpha, sizes, n_terms, batch_docs, done, seed))
            alpha = np.frombuffer(learnt.filter(F.col("term_id") == PRIOR).first()["weights"])
            weights = learnt.filter(F.col("term_id") != PRIOR)
        terms.join(weights, "term_id").write.mode("overwrite").parquet(f"{path}/model")
    storage.write_marker(spark, f"{path}/model.json", json.dumps({"k": k, "alpha": alpha.tolist()}))
    return topicfit.load_topics(spark, path)


def dominant_from_shares(shares: DataFrame) -> DataFrame:
    """(id, Dominant_Topic, Topic_Perc_Contrib): likeliest topic, lowest on a tie."""
    best = shares.groupBy("id").agg(F.min(F.struct((-F.col("share")).alias("neg"), F.col("topic"))).alias("b"))
    return best.select("id", F.col("b.topic").cast("int").alias("Dominant_Topic"),
                       F.bround(-F.col("b.neg"), 4).alias("Topic_Perc_Contrib"))


def log_perplexity(model: TopicModel, bow: DataFrame) -> float:
    """Minus the variational bound of the log-likelihood of the counts (id, term_id, n), for each token."""
    k, totals, alpha = model.k, model.totals, model.alpha
    eta = 1 / k
    _, distinct = distinct_documents(bow.join(model.rows.select("term_id"), "term_id", "left_semi"))
    docs, used = _in_blocks(distinct)

    def of_documents(docs_part: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        term_ids, beta = _expected(terms, totals)
        bound = tokens = 0.0
        for part in _slices(docs_part, k):
            gamma, theta, place, _, sizes = _estimate(part, term_ids, beta, alpha)
            counts, copies = np.concatenate(part["counts"].to_numpy()), part["copies"].to_numpy()
            whole = gamma.sum(axis=1)
            logs = np.log((beta[place] * np.repeat(theta, sizes, axis=0)).sum(axis=1) + 1e-100)
            logs -= np.repeat(digamma(whole), sizes)
            bound += (np.repeat(copies, sizes) * counts * logs).sum()
            tokens += (np.repeat(copies, sizes) * counts).sum()
            topics = (alpha - gamma) * (digamma(gamma) - digamma(whole)[:, None]) + _log_gamma(gamma) - _log_gamma(alpha)
            bound += (copies * (topics.sum(axis=1) - _log_gamma(whole) + _log_gamma(alpha.sum()))).sum()
        return pd.DataFrame({"bound": [bound], "tokens": [tokens]})

    def of_topics(batches):
        for part in batches:
            weights = unpack(part["weights"], k)
            bound = (eta - weights) * (digamma(weights) - digamma(totals)) + _log_gamma(weights) - _log_gamma(np.array(eta))
            yield pd.DataFrame({"bound": [bound.sum()], "terms": [len(part)]})

    rows = used.join(model.rows.select("term_id", "weights"), "term_id").groupBy("block")
    seen = docs.groupBy("block").cogroup(rows).applyInPandas(of_documents, "bound double, tokens double").agg(
        F.sum("bound"), F.sum("tokens")).first()
    topics = model.rows.select("weights").mapInPandas(of_topics, "bound double, terms long").agg(
        F.sum("bound"), F.sum("terms")).first()
    ends = (_log_gamma(np.array(topics[1] * eta)) - _log_gamma(totals)).sum()
    return float(-(seen[0] + topics[0] + ends) / seen[1])
