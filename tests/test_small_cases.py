"""Hand-checked cases for single operators, built from small invented rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from papergraph.functions import dates, text
from papergraph.operators import citations as C
from papergraph.operators import papers as P
from papergraph.operators import similarity as S
from papergraph.operators import stats, textprep, topics
from papergraph.plans.similarity import parquet_to_csv


def _one_col(spark, values, name="v", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_version_date_and_year(spark):
    df = _one_col(spark, ["Mon, 2 Apr 2007 19:18:42 GMT", "Tue, 24 Jul 2007 20:10:27 GMT", "junk", None])
    rows = df.select(dates.date_of(F.col("v")), dates.year_of(F.col("v"))).collect()
    assert [r[0] for r in rows] == [dt.date(2007, 4, 2), dt.date(2007, 7, 24), None, None]
    assert [r[1] for r in rows] == [2007, 2007, None, None]


def test_latest_version_is_last_element_and_year_filter(spark):
    schema = ("id string, title string, authors string, submitter string, categories string, "
              "abstract string, versions array<struct<version:string,created:string>>")
    rows = [
        ("a", "T\nA", "X", None, "cs.LG", "  body\n ", [("v1", "Mon, 1 Jan 2017 00:00:00 GMT"),
                                                        ("v2", "Tue, 1 Jan 2019 00:00:00 GMT")]),
        ("b", "T", "X", "s", "cs.AI", "b", [("v1", "Mon, 1 Jan 2018 00:00:00 GMT")]),
        ("c", "T", "X", "s", "cs.CV", "c", []),
        # the last element decides even when an earlier one is later
        ("d", "T", "X", "s", "cs.lg cs.CV", "d", [("v1", "Mon, 1 Jan 2020 00:00:00 GMT"),
                                                   ("v2", "Mon, 1 Jan 2016 00:00:00 GMT")]),
        ("e", "T", "X", "s", "astro-ph.CO cs.LG", "e", [("v1", "junk")]),
    ]
    out = {r["id"]: r for r in P.select_corpus(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"a"}
    assert out["a"]["title"] == "T A" and out["a"]["abstract"] == "body" and out["a"]["year"] == 2019


def test_clean_text(spark):
    df = _one_col(spark, ["RT Self-driving cars! https://x.org/a", "Café  au\nlait", "rt"])
    got = [r[0] for r in df.select(text.clean_text(F.col("v"))).collect()]
    assert got == ["selfdriving cars", "caf  au\nlait", "rt"]


def test_split_authors(spark):
    df = _one_col(spark, ["Alexander Roy, Bo Chen, and Ann Lee", "A, B, and C", "Alexandro and\nBea",
                          "K. G\\\"odel and Ann"])
    got = [r[0] for r in df.select(text.split_author_names(F.col("v"))).collect()]
    assert got == [["Alexander Roy", "Bo Chen", "Ann Lee"], ["A", "B", "C"], ["Alexandro", "Bea"],
                   ['K. G"odel', "Ann"]]


def test_category_filters(spark):
    cur = spark.createDataFrame([("p1", "astro-ph.CO"), ("p2", "astro-ph  cs.LG"), ("p3", "cs.lg")],
                                "id string, categories string")
    codes = spark.createDataFrame([("astro-ph",), ("cs.LG",)], "code string")
    exact = {r["id"]: r["matched"] for r in P.filter_categories_exact(cur, codes).collect()}
    assert exact == {"p2": ["astro-ph", "cs.LG"]}
    substring = cur.filter(text.contains_any(F.col("categories"), ["astro-ph"])).count()
    assert substring == 2


def test_word_tokens_remove_accents_and_short_tokens(spark):
    df = _one_col(spark, ["A café in 3D", "Øresund straße élan naïve_x"])
    got = [r[0] for r in df.select(text.word_tokens(F.col("v"))).collect()]
    assert got == [["cafe", "in"], ["øresund", "straße", "elan", "naive"]]


def _greedy(tokens, pairs):
    out, i = [], 0
    while i < len(tokens):
        if i + 1 < len(tokens) and (tokens[i], tokens[i + 1]) in pairs:
            out.append(tokens[i] + "_" + tokens[i + 1])
            i += 2
        else:
            out.append(tokens[i])
            i += 1
    return out


def test_phrases_of_a_long_text_merge_in_one_pass(spark):
    """A text of 30,000 words, made up for the test; work for each pair of its words would not end."""
    df = spark.range(1).select(F.lit("long").alias("id"), F.flatten(F.array_repeat(
        F.array(*map(F.lit, "abc")), 10_000)).alias("tokens"))
    table = spark.createDataFrame([("a", "b"), ("b", "c")], "left string, right string")
    assert textprep.apply_phrases(df, "tokens", table).first()["tokens"] == ["a_b", "c"] * 10_000


def test_apply_phrases_cases_and_brute_force(spark):
    rng = random.Random(7)
    docs = [["a", "b", "c", "d"], ["a", "a", "a"], [], ["x"]]
    docs += [[rng.choice("abc") for _ in range(rng.randint(0, 12))] for _ in range(40)]
    pairs = {("a", "b"), ("b", "c"), ("c", "d"), ("a", "a"), ("c", "a")}
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id string, tokens array<string>")
    table = spark.createDataFrame(sorted(pairs), "left string, right string")
    got = {r["id"]: r["tokens"] for r in textprep.apply_phrases(df, "tokens", table).collect()}
    assert got["0"] == ["a_b", "c_d"]
    assert got["1"] == ["a_a", "a"]
    for i, d in enumerate(docs):
        assert got[str(i)] == _greedy(d, pairs), d


def test_learn_phrases_scores(spark):
    docs = [["deep", "graph", "model"], ["deep", "graph", "model"], ["deep", "graph", "search"],
            ["protein", "folding"]]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id string, tokens array<string>")
    got = {(r["left"], r["right"]): r["score"] for r in textprep.learn_phrases(df, "tokens", 1, 1).collect()}
    assert math.isclose(got[("deep", "graph")], 2.222222, abs_tol=1e-6)
    assert math.isclose(got[("graph", "model")], 1.666667, abs_tol=1e-6)
    assert ("graph", "search") not in got


def _four_docs(spark):
    docs = ["deep graph model", "deep graph model", "deep graph search", "protein folding"]
    return spark.createDataFrame([(str(i + 1), d) for i, d in enumerate(docs)], "id string, abstract string")


def test_tfidf_and_lexical_pairs(spark):
    corpus = _four_docs(spark)
    tf = S.term_frequencies(S.lexical_tokens(corpus, None))
    w = S.tfidf_vectors(tf, 4)
    idf = {r["term"]: r["idf"] for r in w.select("term", "idf").distinct().collect()}
    assert math.isclose(idf["deep"], 0.223144, abs_tol=1e-6)
    assert math.isclose(idf["model"], 0.510826, abs_tol=1e-6)
    assert math.isclose(idf["search"], 0.916291, abs_tol=1e-6)
    at_half = {(r["i"], r["j"]): r["dot"] for r in S.lexical_pairs(w, 0.5).collect()}
    assert list(at_half) == [("1", "2")] and math.isclose(at_half[("1", "2")], 1.0)
    at_tenth = {(r["i"], r["j"]): r["dot"] for r in S.lexical_pairs(w, 0.1).collect()}
    assert math.isclose(at_tenth[("1", "3")], 0.171142, abs_tol=1e-6)
    assert math.isclose(at_tenth[("2", "3")], 0.171142, abs_tol=1e-6)


def test_lexical_pairs_equal_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    vocab = [f"t{i}" for i in range(30)]
    rows = []
    for d in range(60):
        terms = rng.choice(vocab, size=rng.integers(1, 8), replace=False)
        weights = rng.random(len(terms))
        weights /= np.linalg.norm(weights)
        rows += [(f"d{d:03d}", str(t), float(x)) for t, x in zip(terms, weights)]
    w = spark.createDataFrame(rows, "id string, term string, weight double")
    got = {(r["i"], r["j"]): r["dot"] for r in S.lexical_pairs(w, 0.3, block_size=7).collect()}
    vec = {}
    for i, t, x in rows:
        vec.setdefault(i, {})[t] = x
    ids = sorted(vec)
    want = {}
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            dot = sum(x * vec[ids[b]].get(t, 0.0) for t, x in vec[ids[a]].items())
            if dot > 0.3:
                want[(ids[a], ids[b])] = dot
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_nearest_neighbours_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    base[7] = base[3]
    base[11] = base[3] * 2.0
    rows = [(f"p{i:02d}", [float(x) for x in v]) for i, v in enumerate(base)]
    df = spark.createDataFrame(rows, "id string, embedding array<double>")
    rows_out = S.nearest_neighbours(df, 5, block_size=6, row_chunk=4).collect()
    got = {}
    for r in rows_out:
        got.setdefault(r["paper"], []).append((r["rank"], r["neighbour"]))
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(len(base)):
        cand = sorted((-round(float(sims[i, j]), 6), f"p{j:02d}") for j in range(len(base)) if j != i)
        want = [n for _, n in cand[:5]]
        assert [n for _, n in sorted(got[f"p{i:02d}"])] == want


def test_response_classes(spark):
    bodies = ['{"error":"x"}', '{"message":"Forbidden"}', '{"citations":[]}', '{"references":[]}',
              None, '{"references": [{"archiveId": "a"}', "[1, 2]", '{"error": "x", "message": "Forbidden"}']
    df = spark.createDataFrame([(i, "p", "w1", b) for i, b in enumerate(bodies)],
                               "fetch_id long, paper_id string, worker string, body string")
    got = [r["class"] for r in C.classify_responses(df).orderBy("fetch_id").collect()]
    assert got == ["error", "throttled", "malformed", "ok", "malformed", "malformed", "malformed", "error"]


def test_citation_links_and_direction(spark):
    # A references B and a null id; C and X cite A; X is not a corpus paper.
    body_a = '{"references": [{"archiveId": "B"}, {"archiveId": null}], "citations": [{"archiveId": "C"}, {"archiveId": "X"}]}'
    resp = spark.createDataFrame([(1, "A", "w1", body_a)], "fetch_id long, paper_id string, worker string, body string")
    ids = spark.createDataFrame([("A",), ("B",), ("C",)], "id string")
    merged = C.merge_runs(C.harvest_links(resp, ids))
    cited_by_a = sorted(r["Source"] for r in merged.filter(F.col("Target") == "A").collect())
    assert cited_by_a == ["B", "C"]
    directed = {(r["cited"], r["citing"]) for r in C.directed_links(resp, ids).collect()}
    assert directed == {("B", "A"), ("A", "C")}


def test_dominant_topic_ties_and_zero_shares(spark):
    shares = spark.createDataFrame(
        [("p", 22, 0.4), ("p", 5, 0.4), ("p", 34, 0.2), ("p", 34, 0.2), ("z", 1, 0.0), ("z", 2, 0.0),
         ("q", 3, 0.12345), ("q", 3, 0.1)],
        "paper_id string, topic int, share double")
    got = {r["id"]: r for r in topics.dominant_topics(shares, None).collect()}
    assert set(got) == {"p", "q"}
    assert got["p"]["Dominant_Topic"] == 5 and got["p"]["Topic_Perc_Contrib"] == 0.4
    assert got["q"]["Topic_Perc_Contrib"] == 0.1234


def test_coherence_four_documents(spark):
    docs = [["deep", "graph", "model"], ["deep", "graph", "model"], ["deep", "graph", "search"],
            ["protein", "folding"]]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id string, lemmas array<string>")
    top = spark.createDataFrame([(0, t) for t in ("deep", "graph", "model")] +
                                [(1, t) for t in ("deep", "search", "protein")], "topic int, term string")
    got = {r["topic"]: r["coherence"] for r in topics.coherence(top, df, "lemmas", 110).collect()}
    assert math.isclose(got[0], 0.937012, abs_tol=1e-6)
    assert math.isclose(got[1], 0.284087, abs_tol=1e-6)


def test_length_stats_and_histogram(spark):
    corpus = _four_docs(spark)
    row = stats.length_stats(corpus, "abstract").first()
    assert (row["n"], row["mean"], row["median"], row["stddev"], row["p01"], row["p99"]) == (
        4, 16.0, 16.0, 0.71, 15.0, 17.0)
    hist = {r["bin"]: (r["lower"], r["upper"], r["n"]) for r in stats.length_histogram(corpus, "abstract", 2).collect()}
    assert hist == {0: (15.0, 16.0, 1), 1: (16.0, 17.0, 3)}


def test_noun_phrases_with_lexicon(spark):
    lexicon = spark.createDataFrame(
        [("the", "the", "DET"), ("a", "a", "DET"), ("fast", "fast", "ADJ"), ("deep", "deep", "ADJ"),
         ("model", "model", "NOUN"), ("detects", "detect", "VERB"), ("objects", "object", "NOUN"),
         ("in", "in", "ADP"), ("running", "run", "VERB"), ("running", "running", "NOUN")],
        "form string, lemma string, pos string")
    corpus = spark.createDataFrame(
        [("1", "The fast deep model detects objects, in a running graph-net."),
         ("2", "deep deep"), ("3", "")], "id string, abstract string")
    got = {r["id"]: r["phrases"] for r in textprep.noun_phrases(corpus, lexicon).collect()}
    assert got["1"] == ["the fast deep model", "objects", "a running graph-net"]
    assert got["2"] == [] and got["3"] == []


def test_lemmatize_keeps_unknown_and_drops_function_words(spark):
    lexicon = spark.createDataFrame(
        [("running", "run", "VERB"), ("running", "running", "NOUN"), ("the", "the", "DET"),
         ("models", "model", "NOUN")], "form string, lemma string, pos string")
    docs = spark.createDataFrame([("1", ["the", "running", "models", "deep_net", "the"])],
                                 "id string, lemmas array<string>")
    got = textprep.lemmatize(docs, "lemmas", lexicon).first()["lemmas"]
    assert got == ["running", "model", "deep_net"]


def test_accents_are_removed_as_by_canonical_decomposition(spark):
    texts = ["한국어 각 가 힣 café", "ø ß Å é", "", None, "x각y 𝒳 が"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(text.remove_accents(F.col("t"))).collect()
    assert [r[0] for r in found] == [
        t and "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn") for t in texts]


def test_each_parquet_part_becomes_one_csv_part(spark, scratch):
    rows = spark.range(240).selectExpr("concat('1901.', id, '0') as i", "id / 7 as dot")
    rows.repartition(24).write.parquet(f"{scratch}/parts")
    found = parquet_to_csv(spark, f"{scratch}/parts", f"{scratch}/csv", "i string, dot double")
    assert len(found.inputFiles()) == len(spark.read.parquet(f"{scratch}/parts").inputFiles()) == 24
    assert sorted(found.collect()) == sorted(rows.collect())
