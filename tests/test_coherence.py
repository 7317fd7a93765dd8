"""C_v coherence against a literal window-by-window computation."""

from __future__ import annotations

import math
import random

import numpy as np

from papergraph.operators import textprep, topics
from papergraph.plans.corpus import corpus
from papergraph.sources.tables import read_table


def _brute_cv(docs, topic_terms, window=110, eps=1e-12):
    windows = []
    for d in docs:
        if not d:
            continue
        if len(d) >= window:
            windows += [set(d[s:s + window]) for s in range(len(d) - window + 1)]
        else:
            windows.append(set(d))
    n = len(windows)
    out = {}
    for topic, terms in topic_terms.items():
        p1 = {t: sum(t in w for w in windows) / n for t in terms}
        m = np.zeros((len(terms), len(terms)))
        for i, a in enumerate(terms):
            for j, b in enumerate(terms):
                pab = p1[a] if a == b else sum(a in w and b in w for w in windows) / n
                denom = p1[a] * p1[b]
                m[i, j] = 0.0 if denom == 0 else math.log((pab + eps) / denom) / -math.log(pab + eps)
        total = m.sum(axis=0)
        cos = []
        for i in range(len(terms)):
            nv, nt = np.linalg.norm(m[i]), np.linalg.norm(total)
            cos.append(0.0 if nv == 0 or nt == 0 else float(m[i] @ total / (nv * nt)))
        out[topic] = float(np.mean(cos))
    return out


def test_coherence_matches_windows_on_corpus(spark, sf0001):
    words = read_table(spark, sf0001, "topic_words")
    top = topics.topic_top_terms(words, 20).filter("topic < 6").select("topic", "term")
    prep = textprep.prepare_topic_corpus(corpus(spark, sf0001), "noun_phrases",
                                         read_table(spark, sf0001, "stop_words").filter("list = 'long'"),
                                         read_table(spark, sf0001, "lexicon"))
    # a short window makes long documents contribute many sliding windows
    got = {r["topic"]: r["coherence"] for r in topics.coherence(top, prep.lemmas, "lemmas", 12).collect()}
    docs = [r["lemmas"] for r in prep.lemmas.collect()]
    terms = {}
    for r in top.collect():
        terms.setdefault(r["topic"], []).append(r["term"])
    want = _brute_cv(docs, {t: sorted(v) for t, v in terms.items()}, window=12)
    assert got.keys() == want.keys()
    for t in want:
        assert math.isclose(got[t], want[t], abs_tol=1e-9), (t, got[t], want[t])


def test_planted_topics_more_coherent_than_mixed(spark):
    rng = random.Random(3)
    vocabs = [[f"{p}{i}" for i in range(10)] for p in ("red", "blue")]
    docs = [[rng.choice(v) for _ in range(30)] for v in vocabs for _ in range(40)]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id string, lemmas array<string>")
    planted = [(0, t) for t in vocabs[0][:5]] + [(1, t) for t in vocabs[1][:5]]
    mixed = [(0, t) for t in vocabs[0][:3] + vocabs[1][:2]] + [(1, t) for t in vocabs[1][2:5] + vocabs[0][3:5]]
    score = {}
    for name, rows in (("planted", planted), ("mixed", mixed)):
        top = spark.createDataFrame(rows, "topic int, term string")
        score[name] = topics.coherence(top, df, "lemmas", 110).first()["mean_coherence"]
    assert score["planted"] > score["mixed"]
