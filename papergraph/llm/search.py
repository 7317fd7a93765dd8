"""Ranked lexical search over an index of documents grouped by length.

A document's score for a query is the sum, over the query's terms, of the term's
weight times its impact, which depends on how often the document holds the term
and on ``m``, the document's length in relation to the mean.  All scores are whole
numbers, so they do not depend on the order of adding.

The index has a row per segment of documents.  A segment's documents are sorted by
length; those of equal ``m`` form a stratum, and so a term's postings lie stratum by
stratum.  The impact of a term is worked out once for each frequency in a
stratum.  The largest ones bound what any document of the stratum can score: a
query visits strata from the highest bound down and stops when no other one can
reach the results found.  Every segment names its best documents, of which the
best of all are ranked.

Null texts and texts without terms are never found; nor are scores of 0.  Queries
without terms have no results.  Rows that share an id are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.llm.textblocks import read_block, store_blocks
from papergraph.llm.wordcodes import word_codes
from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 8 << 20
#: Bytes of queries that are sent to all segments at a time.
QUERY_BYTES = 2 << 20
#: Terms are runs of ASCII letters and digits and all other characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _segment(held: list[pa.RecordBatch], segment: int) -> pa.RecordBatch:
    """Postings of a segment's documents, by term and, within it, by the documents' length."""
    codes, starts, at = [], [np.zeros(1, np.int64)], 0
    for batch in held:
        words, cuts = word_codes(batch["text"], gaps=_GAPS)
        codes.append(words)
        starts.append(cuts[1:] + at)
        at += len(words)
    sizes = np.diff(np.concatenate(starts))
    order = np.argsort(sizes, kind="stable")
    order = order[np.searchsorted(sizes[order], 1):]  # documents without terms are left out
    place = np.zeros(len(sizes), np.int64)
    place[order] = np.arange(len(order))
    terms, which = np.unique(np.concatenate(codes), return_inverse=True)
    cells, tf = np.unique(which * max(1, len(order)) + np.repeat(place, sizes), return_counts=True)
    counts = np.bincount(cells // max(1, len(order)), minlength=len(terms))
    ids = pa.concat_arrays([b["doc_id"] for b in held]).take(pa.array(order))
    parts = [sizes[order].astype("<i8"), terms.astype("<u8"), counts.astype("<u4"),
             (cells % max(1, len(order))).astype("<u4"), tf.astype("<u4")]
    return pa.RecordBatch.from_arrays(
        [pa.array([segment], pa.int64()), pa.ListArray.from_arrays(np.array([0, len(ids)], np.int32), ids),
         *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
        ["segment", "ids", "sizes", "terms", "counts", "docs", "tf"])


def _index(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        segment, held, size = TaskContext.get().partitionId() << 32, [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                held.append(whole.slice(at, 256))
                size += held[-1].nbytes
                if size >= most:
                    yield _segment(held, segment)
                    held, size, segment = [], 0, segment + 1
        if held:
            yield _segment(held, segment)
    return run


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Store the search index of ``docs``: a row per segment, to be passed to ``search``."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return materialize(texts.mapInArrow(
        _index(segment_bytes), f"segment long, ids array<{kind}>, sizes binary, terms binary, counts binary, docs binary, tf binary"))


def _totals(wanted: np.ndarray):
    """Per segment: its documents, their terms, and how many documents hold each wanted term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, terms, counts in zip(*(batch[c].to_pylist() for c in ("sizes", "terms", "counts"))):
                sizes, terms = np.frombuffer(sizes, "<i8"), np.frombuffer(terms, "<u8")
                _, mine, theirs = np.intersect1d(wanted, terms, assume_unique=True, return_indices=True)
                held = np.frombuffer(counts, "<u4")[theirs].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], mine])),
                                                  pa.array(np.concatenate([[len(sizes), sizes.sum()], held]))], ["term", "n"])
    return run


class Queries:
    """Queries in one table of their distinct terms: which terms each has, and how much each counts."""

    def __init__(self, table: pa.Table):
        codes, starts = word_codes(table["text"], gaps=_GAPS)
        self.ids = table["item_id"].combine_chunks()
        self.terms, which = np.unique(codes, return_inverse=True)
        self.own = [np.unique(which[a:b], return_counts=True) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]

    def weigh(self, docs: int, held: np.ndarray) -> None:
        """Weigh the terms by how few of the documents hold them."""
        weights = np.array([floor(1000 * log((2 * docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        self.own = [(terms, times * weights[terms]) for terms, times in self.own]


class Strata:
    """The postings of the queried terms in one segment, in runs of one term in one stratum."""

    def __init__(self, row: dict, wanted: np.ndarray, docs: int, words: int):
        m = 25 + 75 * np.frombuffer(row["sizes"], "<i8") * docs // words
        _, mine, theirs = np.intersect1d(wanted, np.frombuffer(row["terms"], "<u8"), assume_unique=True, return_indices=True)
        counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        sizes = counts[theirs]
        where = np.repeat((np.cumsum(counts) - counts)[theirs] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        self.docs = np.frombuffer(row["docs"], "<u4")[where].astype(np.int64)
        tf = np.frombuffer(row["tf"], "<u4")[where].astype(np.int64)
        strata, self.stratum = np.unique(m, return_inverse=True)
        self.n_strata, stratum = len(strata), self.stratum[self.docs]
        kinds, kind = np.unique(stratum * (tf.max(initial=0) + 1) + tf, return_inverse=True)  # stratum and frequency
        of, tf = np.divmod(kinds, tf.max(initial=0) + 1)
        self.impacts = (1_000_000_000 * tf // (1000 * tf + 8 * strata[of]))[kind]
        term = np.repeat(mine, sizes)
        self.starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0))
        self.ends = np.append(self.starts[1:], len(term))
        self.runs = np.searchsorted(term[self.starts], np.arange(len(wanted) + 1))  # where each term's runs start
        self.run_stratum = stratum[self.starts]
        self.most = np.maximum.reduceat(self.impacts, self.starts) if len(term) else self.impacts

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of the segment and their scores; equal scores in ``order``."""
        sizes = self.runs[terms + 1] - self.runs[terms]
        runs = np.repeat(self.runs[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        weights = np.repeat(weights, sizes)
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.run_stratum[runs], weights * self.most[runs])
        visits = np.argsort(-bounds, kind="stable")
        turn = np.empty_like(visits)
        turn[visits] = np.arange(len(visits))
        turns = turn[self.run_stratum[runs]]
        found, scores, floor_, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, 0, 16
        while at < len(visits) and bounds[visits[at]] >= floor_:  # a document that ties may come first by its id
            now = np.flatnonzero((turns >= at) & (turns < at + step))
            lengths = (self.ends - self.starts)[runs[now]]
            where = np.repeat(self.starts[runs[now]] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            sums = np.zeros(len(self.stratum), np.int64)
            np.add.at(sums, self.docs[where], np.repeat(weights[now], lengths) * self.impacts[where])
            new = np.flatnonzero(sums >= floor_)
            found, scores = np.concatenate([found, new]), np.concatenate([scores, sums[new]])
            kept = np.lexsort((order[found], -scores))[:k]
            found, scores = found[kept], scores[kept]
            floor_ = scores[-1] if len(scores) == k else 1
            at, step = at + step, step * 2
        return found, scores


def _search(queries, docs: int, words: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for place in range(batch.num_rows):
                row = {c: batch[c][place].as_py() for c in ("sizes", "terms", "counts", "docs", "tf")}
                ids = batch["ids"][place].values
                strata, order = Strata(row, asked.terms, docs, words), np.empty(len(ids), np.int64)
                order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                best = [strata.best(*own, k, order) for own in asked.own]
                item = np.repeat(np.arange(len(best)), [len(found) for found, _ in best])
                found, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [asked.ids.take(pa.array(item)), ids.take(pa.array(found)), pa.array(scores)], ["item_id", "doc_id", "score"])
    return run


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id",
           query_text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of the index for each query: query id, ``rank`` from 1, document id and ``score``."""
    spark = index.sparkSession
    kinds = queries.schema[query_id].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    parts = store_blocks(queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text")), QUERY_BYTES)
    schema = f"item_id {kinds[0]}, doc_id {kinds[1]}, score long"
    found = spark.createDataFrame([], schema)
    for part in parts.toLocalIterator():  # bounded blocks of queries, each against the whole index
        asked = Queries(read_block(part["path"]))
        totals = dict(index.select("sizes", "terms", "counts").mapInArrow(_totals(asked.terms), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        docs, words = totals.get(-2, 0), totals.get(-1, 0)
        if docs:
            asked.weigh(docs, np.array([totals.get(i, 0) for i in range(len(asked.terms))]))
            found = found.unionByName(index.mapInArrow(_search(spark.sparkContext.broadcast(asked), docs, words, k), schema))
    first = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(query_id), "rank", F.col("doc_id").alias(id_column), "score")
