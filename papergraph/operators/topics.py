"""Tables of a fitted topic model: dominant topics, top terms, relevance, distances, coherence.

The model is given as plain tables -- topic-term weights (topic, term, weight)
and document-topic shares (paper_id, topic, share) -- so these operators work
the same for the stored model and for models fitted here.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.operators import blocks
from papergraph.operators.common import bounded_broadcast, materialize
from papergraph.session import ship_package

# --------------------------------------------------------------------------
# Topic-term tables


def _ranked_terms(words: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term"))
    return words.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def topic_top_terms(words: DataFrame, n: int = 20) -> DataFrame:
    """(topic, rank, term, prob): the n heaviest terms of each topic, ties by term."""
    total = words.groupBy("topic").agg(F.sum("weight").alias("__total"))
    ranked = _ranked_terms(words, n).join(total, "topic")
    return ranked.select("topic", F.col("rank").cast("int"), "term",
                         (F.col("weight") / F.col("__total")).alias("prob"))


def topic_keywords(words: DataFrame, n: int = 10) -> DataFrame:
    """(topic, keywords): the top n terms in rank order joined by ', '."""
    ranked = _ranked_terms(words, n)
    grouped = ranked.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
    return grouped.select("topic", F.array_join(F.transform("t", lambda s: s.getField("term")), ", ")
                          .alias("keywords"))


def term_relevance(words: DataFrame, lam: float = 0.6, n: int = 30) -> DataFrame:
    """(topic, rank, term, relevance, phi): lam ln phi + (1 - lam) ln(phi / p)."""
    pos = words.filter(F.col("weight") > 0)
    topic_total = pos.groupBy("topic").agg(F.sum("weight").alias("__tt"))
    term_total = pos.groupBy("term").agg(F.sum("weight").alias("__wt"))
    grand = pos.agg(F.sum("weight")).first()[0] or 0.0
    t = pos.join(topic_total, "topic").join(term_total, "term")
    phi = F.col("weight") / F.col("__tt")
    p = F.col("__wt") / F.lit(float(grand))
    rel = F.lit(lam) * F.log(phi) + F.lit(1.0 - lam) * F.log(phi / p)
    scored = t.select("topic", "term", rel.alias("relevance"), phi.alias("phi"))
    w = Window.partitionBy("topic").orderBy(F.col("relevance").desc(), F.col("term"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("topic", F.col("rank").cast("int"), "term", "relevance", "phi")


def _jsd_block(pdf: pd.DataFrame) -> pd.DataFrame:
    side_a, side_b, same = blocks.split_sides(pdf)
    empty = pd.DataFrame({"topic_a": [], "topic_b": [], "jsd": []})
    if len(side_a) == 0 or len(side_b) == 0:
        return empty
    terms = pd.Index(pd.unique(pd.concat([side_a["term"], side_b["term"]], ignore_index=True)))
    ta, ia = np.unique(side_a["topic"].to_numpy(), return_inverse=True)
    tb, ib = np.unique(side_b["topic"].to_numpy(), return_inverse=True)
    pa = np.zeros((len(ta), len(terms)))
    pb = np.zeros((len(tb), len(terms)))
    pa[ia, terms.get_indexer(side_a["term"])] = side_a["phi"].to_numpy()
    pb[ib, terms.get_indexer(side_b["term"])] = side_b["phi"].to_numpy()
    out = []
    for i in range(len(ta)):
        p = pa[i][None, :]
        m = (p + pb) / 2.0
        with np.errstate(divide="ignore", invalid="ignore"):
            kp = np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0) / np.where(m > 0, m, 1.0)), 0.0)
            kq = np.where(pb > 0, pb * np.log(np.where(pb > 0, pb, 1.0) / np.where(m > 0, m, 1.0)), 0.0)
        jsd = 0.5 * kp.sum(axis=1) + 0.5 * kq.sum(axis=1)
        for j in range(len(tb)):
            a, b = int(ta[i]), int(tb[j])
            if a == b or (same and a > b):
                continue
            out.append((min(a, b), max(a, b), float(min(max(jsd[j], 0.0), math.log(2)))))
    if not out:
        return empty
    return pd.DataFrame(out, columns=["topic_a", "topic_b", "jsd"])


def topic_distances(words: DataFrame, block_topics: int = 256) -> DataFrame:
    """(topic_a, topic_b, jsd) for every pair of topics, topic_a < topic_b.

    Topics are grouped into blocks; each block pair compares its topics'
    dense distributions in one pandas task, so every pair is scored without
    joining terms pairwise.
    """
    total = words.groupBy("topic").agg(F.sum("weight").alias("__t"))
    phi = words.join(total, "topic").select(
        F.col("topic").cast("int"), "term", (F.col("weight") / F.col("__t")).alias("phi"))
    n_topics = phi.select("topic").distinct().count()
    n_blocks = blocks.block_count(n_topics, block_topics)
    paired = blocks.to_block_pairs(phi, "topic", n_blocks)
    return paired.groupBy("__lo", "__hi").applyInPandas(
        _jsd_block, "topic_a int, topic_b int, jsd double")


# --------------------------------------------------------------------------
# Document-topic tables


def clean_shares(shares: DataFrame) -> DataFrame:
    """Exact repeats once; the greatest share per (paper, topic)."""
    return shares.groupBy("paper_id", "topic").agg(F.max("share").alias("share"))


def dominant_topics(shares: DataFrame, keywords: DataFrame | None) -> DataFrame:
    """(id, Dominant_Topic, Topic_Perc_Contrib, Keywords) per paper with a positive share.

    The dominant topic has the greatest share, the lowest topic on a tie; the
    choice is a ``min`` over (-share, topic), aggregated partially per paper.
    """
    cleaned = clean_shares(shares)
    best = cleaned.groupBy("paper_id").agg(
        F.min(F.struct((-F.col("share")).alias("neg"), F.col("topic"))).alias("b"),
        F.max("share").alias("mx"))
    dom = best.filter(F.col("mx") > 0).select(
        F.col("paper_id").alias("id"),
        F.col("b.topic").cast("int").alias("Dominant_Topic"),
        F.bround(-F.col("b.neg"), 4).alias("Topic_Perc_Contrib"))
    if keywords is None:
        return dom.withColumn("Keywords", F.lit(None).cast("string"))
    kw = bounded_broadcast(keywords.select(F.col("topic").alias("Dominant_Topic"),
                                           F.col("keywords").alias("Keywords")))
    return dom.join(kw, "Dominant_Topic", "left").select(
        "id", "Dominant_Topic", "Topic_Perc_Contrib", "Keywords")


def topic_sizes(dominant: DataFrame) -> DataFrame:
    """(Dominant_Topic, num_papers, share), largest first."""
    counts = dominant.groupBy("Dominant_Topic").agg(F.count(F.lit(1)).alias("num_papers"))
    total = F.sum("num_papers").over(Window.partitionBy())
    return counts.select("Dominant_Topic", "num_papers", (F.col("num_papers") / total).alias("share")) \
        .orderBy(F.col("num_papers").desc(), F.col("Dominant_Topic"))


def representative_papers(dominant: DataFrame, papers: DataFrame) -> DataFrame:
    """Per topic the paper with the highest rounded share (ties to the smaller id)."""
    best = dominant.groupBy("Dominant_Topic").agg(
        F.min(F.struct((-F.col("Topic_Perc_Contrib")).alias("neg"), F.col("id"),
                       F.col("Keywords"))).alias("b"))
    reps = best.select(F.col("Dominant_Topic").alias("Topic_Num"), F.col("b.id").alias("id"),
                       (-F.col("b.neg")).alias("Topic_Perc_Contrib"), F.col("b.Keywords").alias("Keywords"))
    text_cols = papers.select("id", "title", "abstract")
    return reps.join(text_cols, "id", "left").select(
        F.col("Topic_Num").cast("int"), "id", "Topic_Perc_Contrib", "Keywords", "title", "abstract")


def topic_trends(corpus: DataFrame, dominant: DataFrame) -> DataFrame:
    """(year, Dominant_Topic, papers, share): corpus papers per topic and year of
    their last version, and the topic's share of that year's papers."""
    joined = corpus.select("id", "year").join(dominant.select("id", "Dominant_Topic"), "id")
    counts = joined.groupBy("year", "Dominant_Topic").agg(F.count(F.lit(1)).alias("papers"))
    per_year = F.sum("papers").over(Window.partitionBy("year"))
    return counts.select(F.col("year").cast("int"), F.col("Dominant_Topic").cast("int"),
                         F.col("papers").cast("long"), (F.col("papers") / per_year).alias("share"))


def paper_topics(corpus: DataFrame, dominant: DataFrame) -> DataFrame:
    """(id, Dominant_Topic, title) for corpus papers with a dominant topic."""
    return corpus.select("id", "title").join(dominant.select("id", "Dominant_Topic"), "id") \
        .select("id", F.col("Dominant_Topic").cast("int"), "title")


def topic_prevalence(shares: DataFrame) -> DataFrame:
    """(topic, papers, prevalence): mean normalised share of each topic over papers."""
    cleaned = clean_shares(shares)
    w = Window.partitionBy("paper_id")
    norm = cleaned.withColumn("__sum", F.sum("share").over(w)).filter(F.col("__sum") > 0)
    n_papers = norm.select("paper_id").distinct().count()
    pos = norm.filter(F.col("share") > 0).withColumn("__p", F.col("share") / F.col("__sum"))
    return pos.groupBy("topic").agg(
        F.count(F.lit(1)).alias("papers"),
        (F.sum("__p") / F.lit(float(max(n_papers, 1)))).alias("prevalence")).select(
        F.col("topic").cast("int"), F.col("papers").cast("long"), "prevalence")


# --------------------------------------------------------------------------
# Coherence


def coherence(top_terms: DataFrame, docs: DataFrame, column: str = "lemmas",
              window: int = 110, eps: float = 1e-12) -> DataFrame:
    """C_v coherence of each topic's top terms over token documents.

    ``top_terms`` is (topic, term).  A document of L >= window tokens has
    L - window + 1 sliding windows, a shorter non-empty one a single window.
    Each occurrence of a top term becomes the interval of windows that hold
    it; a term's intervals merge per document, and pair counts are overlaps
    of merged intervals.  Only top terms are expanded, never whole documents.
    """
    spark = docs.sparkSession
    terms = top_terms.select("topic", "term").distinct()
    vocab = bounded_broadcast(terms.select(F.col("term").alias("__t")).distinct())
    length = F.size(column)
    sized = docs.select("id", F.col(column).alias("__toks"), length.alias("L")).filter(F.col("L") > 0)
    n_windows = F.when(F.col("L") >= window, F.col("L") - window + 1).otherwise(F.lit(1))
    total_windows = sized.agg(F.sum(n_windows)).first()[0] or 0
    occ = sized.select("id", "L", F.posexplode("__toks").alias("pos", "__t")).join(vocab, "__t")
    start = F.when(F.col("L") >= window, F.greatest(F.col("pos") - window + 1, F.lit(0))).otherwise(F.lit(0))
    end = F.when(F.col("L") >= window, F.least(F.col("pos"), F.col("L") - window)).otherwise(F.lit(0))
    iv = occ.select("id", F.col("__t").alias("term"), start.alias("s"), end.alias("e"))
    wt = Window.partitionBy("id", "term").orderBy("s", "e")
    prev_end = F.max("e").over(wt.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("__new", F.when(prev_end.isNull() | (F.col("s") > prev_end + 1), 1).otherwise(0))
    iv = iv.withColumn("__grp", F.sum("__new").over(wt.rowsBetween(Window.unboundedPreceding, 0)))
    merged = iv.groupBy("id", "term", "__grp").agg(F.min("s").alias("s"), F.max("e").alias("e")) \
        .drop("__grp")
    merged = materialize(merged)
    single = merged.groupBy("term").agg(F.sum(F.col("e") - F.col("s") + 1).alias("c"))
    pairs = terms.alias("x").join(terms.alias("y"), "topic").filter(F.col("x.term") < F.col("y.term")) \
        .select("topic", F.col("x.term").alias("a"), F.col("y.term").alias("b"))
    pair_terms = pairs.select("a", "b").distinct()
    ma = merged.select("id", F.col("term").alias("a"), F.col("s").alias("sa"), F.col("e").alias("ea"))
    mb = merged.select("id", F.col("term").alias("b"), F.col("s").alias("sb"), F.col("e").alias("eb"))
    joint = ma.join(bounded_broadcast(pair_terms), "a").join(mb, ["id", "b"]) \
        .filter((F.col("sa") <= F.col("eb")) & (F.col("sb") <= F.col("ea")))
    co = joint.groupBy("a", "b").agg(
        F.sum(F.least("ea", "eb") - F.greatest("sa", "sb") + 1).alias("c"))
    # Per topic: matrices of at most n x n values, scored in one pandas task each.
    single_t = terms.join(single.withColumnRenamed("term", "term"), "term", "left").select(
        "topic", "term", F.coalesce("c", F.lit(0)).alias("c"))
    pair_t = pairs.join(co, ["a", "b"], "left").select("topic", "a", "b", F.coalesce("c", F.lit(0)).alias("c"))
    rows = single_t.select("topic", F.col("term").alias("a"), F.col("term").alias("b"), "c", F.lit(1).alias("kind")) \
        .unionByName(pair_t.withColumn("kind", F.lit(2)))
    tw = float(total_windows)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        topic = int(pdf["topic"].iloc[0])
        s = pdf[pdf["kind"] == 1]
        names = sorted(s["a"].tolist())
        idx = {t: i for i, t in enumerate(names)}
        n = len(names)
        p1 = np.zeros(n)
        for t, c in zip(s["a"], s["c"]):
            p1[idx[t]] = c / tw if tw > 0 else 0.0
        p2 = np.diag(p1.copy())
        for a, b, c in zip(pdf.loc[pdf["kind"] == 2, "a"], pdf.loc[pdf["kind"] == 2, "b"],
                           pdf.loc[pdf["kind"] == 2, "c"]):
            v = c / tw if tw > 0 else 0.0
            p2[idx[a], idx[b]] = v
            p2[idx[b], idx[a]] = v
        denom = np.outer(p1, p1)
        with np.errstate(divide="ignore", invalid="ignore"):
            npmi = np.log((p2 + eps) / denom) / -np.log(p2 + eps)
        npmi = np.where(denom > 0, npmi, 0.0)
        total = npmi.sum(axis=0)
        tn = np.linalg.norm(total)
        cos = []
        for i in range(n):
            vn = np.linalg.norm(npmi[i])
            cos.append(0.0 if vn == 0 or tn == 0 else float(npmi[i] @ total / (vn * tn)))
        return pd.DataFrame({"topic": [topic], "coherence": [float(np.mean(cos)) if cos else 0.0]})

    ship_package(spark)
    per_topic = rows.groupBy("topic").applyInPandas(score, "topic int, coherence double")
    mean = F.avg("coherence").over(Window.partitionBy())
    return per_topic.select("topic", "coherence", mean.alias("mean_coherence"))
