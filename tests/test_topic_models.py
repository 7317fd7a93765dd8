"""Topic-model fits on planted corpora: three disjoint vocabularies, one topic each."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from papergraph.operators import lda

VOCABS = [[f"{p}{i}" for i in range(20)] for p in ("alpha", "beta", "gamma")]


def _planted(spark, shuffled: bool = False):
    rng = random.Random(11)
    rows = []
    for g, vocab in enumerate(VOCABS):
        for d in range(100):
            words = [rng.choice(vocab) for _ in range(50)]
            rows.append((f"g{g}-{d:03d}", words))
    if shuffled:
        pool = [w for _, ws in rows for w in ws]
        rng.shuffle(pool)
        rows = [(pid, pool[i * 50:(i + 1) * 50]) for i, (pid, _) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "id string, lemmas array<string>")
    terms = sorted({w for v in VOCABS for w in v})
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, term_id int")
    return docs, terms, vocab


def _groups_recovered(shares):
    dom = lda.dominant_from_shares(shares)
    per_group = (dom.withColumn("g", F.substring("id", 1, 2)).groupBy("g", "Dominant_Topic").count()
                 .collect())
    best = {}
    for r in per_group:
        if r["count"] > best.get(r["g"], (None, -1))[1]:
            best[r["g"]] = (r["Dominant_Topic"], r["count"])
    topics_of = {g: t for g, (t, _) in best.items()}
    return len(set(topics_of.values())) == 3 and all(c >= 90 for _, c in best.values())


def _counts(docs, vocab):
    return docs.select("id", F.explode("lemmas").alias("term")).groupBy("id", "term").agg(
        F.count("*").alias("n")).join(vocab, "term")


def test_online_fit_recovers_planted_topics_and_perplexity(spark):
    docs, terms, vocab = _planted(spark)
    vectors = lda.count_vectors(docs, terms)
    model = lda.fit_online(vectors, 3, passes=10, seed=100, batch_docs=100)
    assert _groups_recovered(lda.document_topics(model, vectors))
    shares = lda.document_topics(model, vectors).groupBy("id").agg(F.sum("share").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 1) > 1e-6).count() == 0
    planted = lda.log_perplexity(model, vectors)
    mixed_docs, _, _ = _planted(spark, shuffled=True)
    mixed = lda.log_perplexity(model, lda.count_vectors(mixed_docs, terms))
    assert 0 < planted < mixed


def _psi(x, step=1e-5):
    return (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step)


def test_perplexity_equals_a_plain_computation(spark):
    """The bound of three small documents, one of them twice, in loops over single numbers."""
    rows = [("a", 0, "x", 2), ("a", 1, "y", 1), ("b", 1, "y", 3), ("b", 2, "z", 1), ("c", 0, "x", 2), ("c", 1, "y", 1)]
    bow = spark.createDataFrame(rows, "id string, term_id int, term string, n long")
    model = lda.fit_online(bow, 2, passes=3)
    weights = {r["term_id"]: np.frombuffer(r["weights"]) for r in model.rows.collect()}
    alpha, topics, lg = model.alpha, range(2), math.lgamma
    logs = {t: [_psi(w[j]) - _psi(model.totals[j]) for j in topics] for t, w in weights.items()}
    bound = sum(lg(3 * 0.5) - lg(model.totals[j]) for j in topics)
    bound += sum((0.5 - w[j]) * logs[t][j] + lg(w[j]) - lg(0.5) for t, w in weights.items() for j in topics)
    for doc in "abc":
        counts = {t: n for d, t, _, n in rows if d == doc}
        gamma = [a + sum(counts.values()) / 2 for a in alpha]
        for _ in range(500):
            theta = [math.exp(_psi(g)) for g in gamma]
            part = {t: [theta[j] * math.exp(logs[t][j]) for j in topics] for t in counts}
            gamma = [alpha[j] + sum(n * part[t][j] / sum(part[t]) for t, n in counts.items()) for j in topics]
        shares = [_psi(g) - _psi(sum(gamma)) for g in gamma]
        bound += sum(n * math.log(sum(math.exp(shares[j] + logs[t][j]) for j in topics)) for t, n in counts.items())
        bound += sum((alpha[j] - gamma[j]) * shares[j] + lg(gamma[j]) - lg(alpha[j]) for j in topics)
        bound += lg(sum(alpha)) - lg(sum(gamma))
    assert math.isclose(lda.log_perplexity(model, bow), -bound / 10, rel_tol=1e-3)
