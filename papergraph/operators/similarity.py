"""Similarity between papers: TF-IDF vectors, exact lexical pairs, embedding neighbours."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import HashingTF

from papergraph.functions import text
from papergraph.operators import blocks, vectorgroups
from papergraph.operators.common import materialize, small_list
from papergraph.operators.textprep import remove_listed

EMBEDDING_DIM = 64


# --------------------------------------------------------------------------
# Lexical vectors


def lexical_tokens(corpus: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Cleaned abstract split on white space, stop words dropped: (id, tokens)."""
    docs = corpus.select("id", text.whitespace_tokens(text.clean_text(F.col("abstract"))).alias("tokens"))
    if stop_words is None:
        return docs
    return remove_listed(docs, "tokens", stop_words.select(F.col("word")))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """(id, term, tf): raw counts per paper and term."""
    return (tokens.select("id", F.explode("tokens").alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf_vectors(tf: DataFrame, n_docs: int) -> DataFrame:
    """Unit-length TF-IDF weights: tf * ln((N+1)/(df+1)) scaled per paper.

    Document frequencies come from a partial aggregate per term and join back
    on the term; the per-paper norm is a window over the paper's own terms.
    """
    df_t = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_t.select("term", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    raw = tf.join(idf, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id")))
    return raw.withColumn("weight", F.when(norm > 0, F.col("raw") / norm).otherwise(F.lit(0.0))).select(
        "id", "term", "idf", "weight")


def hashed_term_frequencies(tokens: DataFrame, num_features: int = 262_144) -> DataFrame:
    """Term counts folded into hashed buckets (MLlib HashingTF), one vector per paper."""
    htf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    return htf.transform(tokens).select("id", F.size("tokens").alias("n_tokens"), "tf")


def _sparse_pair_scores(a: pd.DataFrame, b: pd.DataFrame, dense_ratio: float = 200.0):
    """Dot products of every (a, b) document pair from long (doc, term, weight) rows.

    Heavy terms (postings product above nA*nB/dense_ratio) go through a dense
    matrix product; light terms through a join of their postings.  Returns
    the dense score matrix nA x nB and the document ids of both sides.
    """
    ids_a, ia = np.unique(a["id"].to_numpy(dtype=object), return_inverse=True)
    ids_b, ib = np.unique(b["id"].to_numpy(dtype=object), return_inverse=True)
    terms = pd.Index(pd.unique(pd.concat([a["term"], b["term"]], ignore_index=True)))
    ta = terms.get_indexer(a["term"])
    tb = terms.get_indexer(b["term"])
    wa = a["weight"].to_numpy(dtype=np.float64)
    wb = b["weight"].to_numpy(dtype=np.float64)
    na, nb, nt = len(ids_a), len(ids_b), len(terms)
    scores = np.zeros((na, nb), dtype=np.float64)
    cnt_a = np.bincount(ta, minlength=nt)
    cnt_b = np.bincount(tb, minlength=nt)
    heavy = (cnt_a.astype(np.float64) * cnt_b) * dense_ratio > float(na) * float(nb)
    heavy_terms = np.nonzero(heavy)[0]
    if len(heavy_terms):
        col_of = np.full(nt, -1, dtype=np.int64)
        chunk = 2048
        for start in range(0, len(heavy_terms), chunk):
            sel = heavy_terms[start:start + chunk]
            col_of[:] = -1
            col_of[sel] = np.arange(len(sel))
            ma = np.zeros((na, len(sel)))
            mb = np.zeros((nb, len(sel)))
            ka = col_of[ta] >= 0
            kb = col_of[tb] >= 0
            ma[ia[ka], col_of[ta[ka]]] = wa[ka]
            mb[ib[kb], col_of[tb[kb]]] = wb[kb]
            scores += ma @ mb.T
    la = ~heavy[ta]
    lb = ~heavy[tb]
    if la.any() and lb.any():
        left = pd.DataFrame({"t": ta[la], "i": ia[la], "w": wa[la]})
        right = pd.DataFrame({"t": tb[lb], "j": ib[lb], "v": wb[lb]})
        joined = left.merge(right, on="t")
        if len(joined):
            flat = joined["i"].to_numpy() * nb + joined["j"].to_numpy()
            prod = joined["w"].to_numpy() * joined["v"].to_numpy()
            scores += np.bincount(flat, weights=prod, minlength=na * nb).reshape(na, nb)
    return scores, ids_a, ids_b


def _long_rows(side: pd.DataFrame) -> pd.DataFrame:
    """Per-document term and weight arrays back to long (id, term, weight) rows."""
    sizes = side["terms"].map(len).to_numpy()
    if sizes.sum() == 0:
        return pd.DataFrame({"id": [], "term": [], "weight": []})
    return pd.DataFrame({
        "id": np.repeat(side["id"].to_numpy(dtype=object), sizes),
        "term": np.concatenate([np.asarray(t, dtype=object) for t in side["terms"]]),
        "weight": np.concatenate([np.asarray(w, dtype=np.float64) for w in side["weights"]]),
    })


def _pairs_above(threshold: float):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        side_a, side_b, same = blocks.split_sides(pdf)
        if len(side_a) == 0 or len(side_b) == 0:
            return pd.DataFrame({"i": [], "j": [], "dot": []}, dtype=object)
        side_a, side_b = _long_rows(side_a), _long_rows(side_b)
        if len(side_a) == 0 or len(side_b) == 0:
            return pd.DataFrame({"i": [], "j": [], "dot": []}, dtype=object)
        scores, ids_a, ids_b = _sparse_pair_scores(side_a, side_b)
        ra, rb = np.nonzero(scores > threshold)
        x, y = ids_a[ra], ids_b[rb]
        dots = scores[ra, rb]
        if same:
            keep = x < y
            x, y, dots = x[keep], y[keep], dots[keep]
            i, j = x, y
        else:
            swap = x > y
            i = np.where(swap, y, x)
            j = np.where(swap, x, y)
        return pd.DataFrame({"i": i.astype(str), "j": j.astype(str), "dot": dots.astype(np.float64)})
    return score


def lexical_pairs(weights: DataFrame, threshold: float = 0.5, block_size: int = 2048) -> DataFrame:
    """Every pair i < j (string order) whose cosine of unit TF-IDF vectors exceeds ``threshold``.

    Blocked exact scoring: each document becomes one row holding its term and
    weight arrays, documents are hashed into blocks, and each block pair is
    scored in one pandas task.
    """
    nonzero = weights.filter(F.col("weight") != 0).select("id", "term", "weight")
    docs = nonzero.groupBy("id").agg(F.collect_list(F.struct("term", "weight")).alias("tw")).select(
        "id", F.transform("tw", lambda x: x.getField("term")).alias("terms"),
        F.transform("tw", lambda x: x.getField("weight")).alias("weights"))
    docs = materialize(docs)
    n_docs = docs.count()
    n_blocks = blocks.block_count(n_docs, block_size)
    paired = blocks.to_block_pairs(docs, "id", n_blocks)
    return paired.groupBy("__lo", "__hi").applyInPandas(
        _pairs_above(threshold), "i string, j string, dot double")


# --------------------------------------------------------------------------
# Embeddings


def valid_vectors(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One usable vector per paper: (id, embedding).

    A paper is left out when any of its rows has a null embedding, its rows
    disagree, the length is not ``dim`` or the vector is all zeros.
    """
    per_paper = vectors.groupBy("paper_id").agg(
        F.count_if(F.col("embedding").isNull()).alias("nulls"),
        F.min("embedding").alias("lo"), F.max("embedding").alias("hi"))
    ok = ((F.col("nulls") == 0) & (F.col("lo") == F.col("hi")) & (F.size("lo") == dim)
          & F.exists("lo", lambda x: x != 0))
    return per_paper.filter(ok).select(F.col("paper_id").alias("id"), F.col("lo").alias("embedding"))


ROW_CHUNK = 1024
#: A task holds at most about so many groups' worth of base vectors, and of queries.
PIECE_GROUPS, QUERY_GROUPS = 64, 8


def _search_groups(rows: DataFrame, base: DataFrame, k: int, block_size: int, row_chunk: int) -> DataFrame:
    """Each row's k best partners scoring ``floor`` or more, within the groups that its ``targets`` name.

    Groups are searched many at a time, so that a row brings back its k best of a
    whole piece of the base and not of each group.  A piece's members and the rows
    that ask for it are both cut, so that a task holds a bounded number of either.
    """
    n_pieces = blocks.block_count(base.count(), PIECE_GROUPS * block_size)
    tasks = math.ceil(2 * rows.sparkSession.sparkContext.defaultParallelism / n_pieces)
    named = F.explode(F.array_distinct(F.transform("targets", lambda group: group % n_pieces))).alias("piece")
    own = (F.col("group") % n_pieces).alias("piece")
    asked = rows.select(named).groupBy("piece").agg(F.count("*").alias("asked"))
    sizes = base.select(own).groupBy("piece").agg(F.count("*").alias("held")).join(asked, "piece")
    pieces = F.broadcast(materialize(sizes.select(  # a row for each piece, of which there are no more than groups
        "piece", F.ceil(F.col("held") / (PIECE_GROUPS * block_size)).cast("int").alias("n_b"),
        F.greatest(F.ceil(F.col("asked") / (QUERY_GROUPS * block_size)),
                   F.least(F.lit(tasks), F.ceil(F.col("asked") / row_chunk))).cast("int").alias("n_q"))))

    def part(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["id", "embedding", "group", "floor", "targets", "piece"]
    asking = (rows.select(*columns[:-1], named).join(pieces, "piece")
              .select(*columns, F.lit(0).alias("side"), part("n_q").alias("qb"), every("n_b").alias("bb")))
    nothing = [F.lit(None).cast("double").alias("floor"), F.lit(None).cast("array<int>").alias("targets")]
    held = (base.select("id", "embedding", "group", *nothing, own).join(pieces, "piece")
            .select(*columns, F.lit(1).alias("side"), every("n_q").alias("qb"), part("n_b").alias("bb")))
    return asking.unionByName(held).groupBy("piece", "qb", "bb").applyInArrow(
        _best_partners(k, row_chunk), "paper string, neighbour string, cosine double, score double")


def nearest_neighbours(vectors: DataFrame, k: int, block_size: int = 4096, with_score: bool = False,
                       row_chunk: int = ROW_CHUNK, near: int = 3, exact: bool = True,
                       only: DataFrame | None = None) -> DataFrame:
    """Each paper's k nearest other papers: (paper, neighbour, cosine, rank).

    Ranked by cosine rounded to 6 places (``score``), descending, ties to the
    smaller id.  Vectors are grouped by direction.  Each paper first meets the
    ``near`` groups nearest to it; its k-th score there is a floor for all
    others, and it goes on only to groups that can hold a partner that good.
    With ``exact=False`` it stops after the first groups, which finds most of the
    nearest papers in time that grows with the number of papers alone.
    ``only`` (id) names the papers to search for, if not all.
    """
    rows, centres = vectorgroups.group_vectors(vectors, block_size, near)
    asking = rows if only is None else materialize(rows.join(only, "id", "left_semi"))
    found = _search_groups(asking.withColumn("floor", F.lit(-2.0)), rows, k, block_size, row_chunk)
    if exact and len(centres) > near:
        found = materialize(_final_top_k(found, k))
        further = materialize(vectorgroups.groups_in_reach(with_floor(asking, found, k), centres, group_radii(rows)))
        more = _search_groups(further, rows, k, block_size, row_chunk)
        found = found.drop("rank").unionByName(more)
    ranked = _final_top_k(found, k)
    return ranked if with_score else ranked.drop("score")


def group_radii(rows: DataFrame) -> dict[int, float]:
    """The widest angle between a member and the centre, for each group."""
    return {r[0]: r[1] for r in rows.groupBy("group").agg(F.max("angle")).collect()}


def with_floor(rows: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Add each row's k-th best score so far as ``floor``; below k partners, any score will do."""
    kth = found.where(F.col("rank") == k).select(F.col("paper").alias("id"), F.col("score").alias("floor"))
    return rows.join(kth, "id", "left").fillna(-2.0, ["floor"])


def _final_top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("paper").orderBy(F.col("score").desc(), F.col("neighbour"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("paper", "neighbour", "cosine", "score", F.col("rank").cast("int"))


def _best_partners(k: int, row_chunk: int):
    """Per piece: each query row's k best base rows (not itself) from its floor on, within its target groups.

    Products in single precision, ``row_chunk`` rows by ``SLAB`` at a time, leave out
    what is surely below the k-th best so far; the rest is scored in double precision.
    A candidate is one number that sorts by row, score (descending) and partner's id.
    """
    def best(table: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        asks = pc.equal(table["side"], 0)
        q = table.filter(asks).sort_by("group")
        b = table.filter(pc.invert(asks)).sort_by("id")
        q_ids, b_ids = (part["id"].combine_chunks() for part in (q, b))
        found = []
        if len(q) and len(b):
            of_q, of_b = (vectorgroups.unit_matrix(part["embedding"]) for part in (q, b))
            group = b["group"].to_numpy()
            by_group = np.argsort(group, kind="stable")
            groups, starts = np.unique(group[by_group], return_index=True)
            ends = np.append(starts[1:], len(group))
            # One more column takes each row's floor off its products, so that all compare with nought.
            light = np.column_stack([of_b[by_group], np.ones(len(of_b))]).astype(np.float32)
            slack = 1e-6 + 2.4e-7 * of_b.shape[1]  # rounding to 6 places and to single precision
            own = pc.fill_null(pc.index_in(q_ids, value_set=b_ids), -1).to_numpy()
            floors = q["floor"].to_numpy()
            for at in range(0, len(q), row_chunk):
                rows = of_q[at:at + row_chunk]
                floor, keys = floors[at:at + row_chunk].copy(), [np.zeros(0, np.int64)]
                wanted = _wanted(q["targets"].slice(at, row_chunk), groups)
                for g, start, end in zip(range(len(groups)), starts, ends):
                    who = np.flatnonzero(wanted[:, g])
                    for left in range(start, end if len(who) else start, SLAB):
                        asking = np.column_stack([rows[who], slack - floor[who]]).astype(np.float32)
                        sims = asking @ light[left:min(left + SLAB, end)].T
                        hits = sims >= np.float32(0)
                        if np.count_nonzero(hits) > 2 * k * len(who) and sims.shape[1] > k + 1:
                            # The k-th best partner here, were the row itself among them.
                            kth = np.partition(sims, -k - 1, axis=1)[:, -k - 1]
                            hits &= sims >= (kth - np.float32(2 * slack))[:, None]
                        r, c = np.divmod(np.flatnonzero(hits), hits.shape[1])  # faster than a search by row and column
                        r, c = who[r], by_group[left + c]
                        score = np.rint(np.einsum("ij,ij->i", rows[r], of_b[c]) * 1e6).astype(np.int64)
                        good = (c != own[at + r]) & (score >= np.rint(floor[r] * 1e6))
                        keys.append((r[good] << 53) | ((1_000_001 - score[good]) << 32) | c[good])
                        if sum(map(len, keys)) > 4 * k * len(rows):
                            keys = [_first_k(keys, k, floor)]
                kept = _first_k(keys, k, floor)
                found.append((at + (kept >> 53), kept & 0xFFFFFFFF, 1_000_001 - (kept >> 32 & 0x1FFFFF)))
        r, c, score = (np.concatenate(part) for part in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        cosine = [np.einsum("ij,ij->i", of_q[r[i:i + SLAB]], of_b[c[i:i + SLAB]]) for i in range(0, len(r), SLAB)]
        return pa.table({"paper": q_ids.take(pa.array(r)), "neighbour": b_ids.take(pa.array(c)),
                         "cosine": np.concatenate([np.zeros(0), *cosine]), "score": score / 1e6})
    return best


SLAB = 4096


def _wanted(targets: pa.ChunkedArray, groups: np.ndarray) -> np.ndarray:
    """Whether each row's targets name each of the (ascending) groups."""
    lists = targets.combine_chunks()
    named = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    place = np.minimum(np.searchsorted(groups, named), len(groups) - 1)
    held = groups[place] == named
    wanted = np.zeros((len(lists), len(groups)), dtype=bool)
    wanted[row[held], place[held]] = True
    return wanted


def _first_k(keys: list[np.ndarray], k: int, floor: np.ndarray) -> np.ndarray:
    """The first k candidates of each row, in order; raises ``floor`` to the k-th score where there is one."""
    ordered = np.sort(np.concatenate(keys))
    row = ordered >> 53
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    last = rank == k - 1
    floor[row[last]] = (1_000_001 - (ordered[last] >> 32 & 0x1FFFFF)) / 1e6
    return ordered[rank < k]


def cross_top_k(queries: DataFrame, base: DataFrame, k: int, block_size: int = 4096) -> DataFrame:
    """For each query paper, its k nearest base papers other than itself."""
    blocks.ship_package(queries.sparkSession)
    group = F.lit(0).alias("group")
    asking = queries.select("id", "embedding", group, F.lit(-2.0).alias("floor"), F.array(F.lit(0)).alias("targets"))
    return _final_top_k(_search_groups(asking, base.select("id", "embedding", group), k, block_size, ROW_CHUNK), k)


def changed_neighbours(lists: DataFrame, before: DataFrame, vectors: DataFrame, k: int,
                       block_size: int = 4096) -> DataFrame:
    """The neighbour lists that change when the papers ``before`` become those of ``vectors``.

    ``before`` is (id, print) and ``vectors`` (id, embedding, print); a paper
    whose print changed counts as one that left and one that entered.  Rescored
    are papers that entered, that lost a listed neighbour, or for which an
    entering paper ranks before their current k-th neighbour (or whose list is
    short).  All other lists stay as a full rebuild would make them, because
    neither losing an unlisted paper nor gaining one below the k-th changes a
    top-k list.  A paper without neighbours, or gone, has one row with nulls.
    """
    same = ["id", "print"]
    entering, leaving = vectors.join(before, same, "left_anti"), before.join(vectors, same, "left_anti").select("id")
    affected = entering.select("id").unionByName(leaving).unionByName(
        lists.join(leaving.select(F.col("id").alias("neighbour")), "neighbour", "left_semi")
        .select(F.col("paper").alias("id")))
    if not entering.isEmpty():
        kth = lists.groupBy("paper").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(F.col("score"), (-F.col("rank")).alias("neg_rank"), F.col("neighbour"))).alias("worst"))
        best = cross_top_k(vectors.join(before, same, "left_semi"), entering, 1, block_size)
        beaten = best.join(kth, "paper", "left").filter(
            F.col("n").isNull() | (F.col("n") < k) | (F.col("score") > F.col("worst.score"))
            | ((F.col("score") == F.col("worst.score")) & (F.col("neighbour") < F.col("worst.neighbour"))))
        affected = affected.unionByName(beaten.select(F.col("paper").alias("id")))
    affected = materialize(affected.distinct())
    rescored = nearest_neighbours(vectors, k, block_size, with_score=True, only=affected)
    return affected.select(F.col("id").alias("paper")).join(rescored, "paper", "left")


def author_recommendations(papers: DataFrame, edges: DataFrame, n: int = 10) -> DataFrame:
    """Each author's ``n`` best papers by summed similarity to the papers they wrote.

    ``edges`` (Source, Target, Weight) count in both directions; an author's own
    papers are left out.  Ranked by the sum rounded to 6 places, ties to the smaller id.
    """
    wrote = materialize(papers.select(F.explode(F.array_distinct(text.split_author_names(F.col("authors")))).alias("author"),
                                      F.col("id").alias("own")))
    both = edges.select(F.col("Source").alias("own"), F.col("Target").alias("paper_id"), "Weight").unionByName(
        edges.select(F.col("Target").alias("own"), F.col("Source").alias("paper_id"), "Weight"))
    scored = (wrote.join(both, "own").groupBy("author", "paper_id")
              .agg(F.sum("Weight").alias("score"), F.count(F.lit(1)).alias("matches"))
              .join(wrote.withColumnRenamed("own", "paper_id"), ["author", "paper_id"], "left_anti"))
    order = Window.partitionBy("author").orderBy(F.round("score", 6).desc(), "paper_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(papers.select(F.col("id").alias("paper_id"), "title"), "paper_id").select(
        "author", F.col("rank").cast("int"), "paper_id", "title", "score", "matches")


def similar_pair_edges(neighbours: DataFrame) -> DataFrame:
    """Unordered edges (Source < Target, Weight = cosine) from neighbour lists."""
    a, b = F.col("paper"), F.col("neighbour")
    edges = neighbours.select(F.least(a, b).alias("Source"), F.greatest(a, b).alias("Target"),
                              F.col("cosine").alias("Weight"))
    return edges.groupBy("Source", "Target").agg(F.max("Weight").alias("Weight"))


def stop_list(stop_words: DataFrame, name: str = "long") -> DataFrame:
    return stop_words.filter(F.col("list") == name).select("word")


__all__ = ["lexical_tokens", "term_frequencies", "tfidf_vectors", "hashed_term_frequencies",
           "lexical_pairs", "valid_vectors", "nearest_neighbours", "similar_pair_edges",
           "stop_list", "small_list"]


def resolve_pair_ids(pairs: DataFrame, papers: DataFrame, ref: str = "ref") -> DataFrame:
    """Pairs keyed by a paper position ``ref`` (paper1_ref, paper2_ref, score) as
    (Source, Target, Weight) ids; an unknown position gives a null id."""
    keys = papers.select(F.col(ref).alias("__ref"), F.col("id"))
    a = pairs.join(keys.withColumnRenamed("__ref", "paper1_ref").withColumnRenamed("id", "Source"),
                   "paper1_ref", "left")
    b = a.join(keys.withColumnRenamed("__ref", "paper2_ref").withColumnRenamed("id", "Target"),
               "paper2_ref", "left")
    return b.select("Source", "Target", F.col("score").alias("Weight"))
