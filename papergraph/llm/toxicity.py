"""Toxicity categories by a classifier chain.

The categories are predicted one after the other, and each model also sees the
probabilities of all earlier categories.  For training, those probabilities come
from models that have not seen the text (out-of-fold), so a later model learns
how far an earlier one can be trusted on new texts.

Null and blank texts have no features and get each model's base rate.  With no
labelled text all probabilities are a half and nothing is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.llm.linear import LinearModel, Rows, features, fit, gather_sample, sampled
from papergraph.operators.common import materialize
from papergraph.session import ship_package

#: A word is typical of a language's toxic texts if so many of them hold it, and so large a share of all its texts that do.
TYPICAL_TEXTS, TYPICAL_SHARE = 3, 0.8
#: Typical words that make a toxic text ``heavy``.
HEAVY_WORDS = 4


def mentions(text: Column, words: tuple[str, ...]) -> Column:
    """Whether any of the words occurs in the text as a whole word, in any case."""
    return text.rlike(r"(?i)\b(" + "|".join(words) + r")\b")


def grade_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 lang_column: str = "lang", label_column: str = "toxic") -> DataFrame:
    """``labels`` with two narrower categories of toxic texts, learnt for each language from all labelled texts.

    ``marked`` texts hold a word that is typical of toxic texts in their language,
    ``heavy`` ones at least ``HEAVY_WORDS`` different ones, or all if the language has
    fewer.  Where too few labels show any typical word, all toxic texts are in both.
    Texts without a language count as one more language.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), (F.col(label_column) == 1).alias("toxic")).dropna()
    words = F.array_distinct(F.split(F.lower(F.col(text_column)), r"[^\p{L}\p{M}\p{N}]+"))
    labelled = materialize(
        docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"),
                    F.col(text_column)).join(known.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "lang", "toxic", F.array_remove(words, "").alias("words")))
    counts = labelled.select("lang", "toxic", F.explode("words").alias("word")).groupBy("lang", "word").agg(
        F.count_if("toxic").alias("in_toxic"), F.count(F.lit(1)).alias("in_all"))
    typical = materialize(counts.where(
        (F.col("in_toxic") >= TYPICAL_TEXTS) & (F.col("in_toxic") >= TYPICAL_SHARE * F.col("in_all"))).select("lang", "word"))
    toxic = labelled.where("toxic")
    held = toxic.select("doc_id", "lang", F.explode("words").alias("word")).join(typical, ["lang", "word"])
    held = held.groupBy("doc_id").agg(F.countDistinct("word").alias("held"))
    there = F.broadcast(typical.groupBy("lang").agg(F.count(F.lit(1)).alias("there")))  # a row per language
    grades = toxic.select("doc_id", "lang").join(there, "lang", "left").groupBy("doc_id").agg(
        F.coalesce(F.max("there"), F.lit(0)).alias("there")).join(held, "doc_id", "left")

    def holds(n: int) -> Column:
        return F.coalesce("held", F.lit(0)) >= F.least(F.lit(n), "there")
    grades = grades.select(F.col("doc_id").alias(id_column), holds(1).alias("marked"), holds(HEAVY_WORDS).alias("heavy"))
    is_toxic = F.col(label_column) == 1
    return materialize(labels.join(grades, id_column, "left").withColumns(
        {c: is_toxic & F.coalesce(c, F.lit(False)) for c in ("marked", "heavy")}))


def fit_chain(rows: Rows, labels: np.ndarray, folds: int = 3) -> list[LinearModel]:
    """One model per column of ``labels``; model j has the earlier j probabilities as extra columns."""
    fold = np.arange(len(rows)) % folds
    earlier, models = np.zeros((len(rows), 0)), []
    for j in range(labels.shape[1]):
        models.append(fit(rows, earlier, labels[:, j]))
        held_out = np.zeros(len(rows))
        for k in range(folds):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if j + 1 < labels.shape[1] and len(test):
                part = fit(rows.take(train), earlier[train], labels[train, j])
                held_out[test] = part.probability(rows.take(test), earlier[test])
        earlier = np.column_stack([earlier, held_out])
    return models


def predict_chain(models: list[LinearModel], rows: Rows) -> np.ndarray:
    """The probability of each category (columns) for each row."""
    found = np.zeros((len(rows), 0))
    for model in models:
        found = np.column_stack([found, model.probability(rows, found)])
    return found


def _predict(models: list[LinearModel], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = predict_chain(models, features(batch["text"]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c) for c in found.T]], ["doc_id", *names])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], sample_rows: int = 4000,
                   flag_from: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability of each category for every text, and ``toxic``: the last one reaches ``flag_from``.

    ``categories`` names the chain in order; each is a condition over ``text`` and the
    columns of ``labels``, which shares the documents' id.  Labels with a null id or
    a null condition are left out.  The chain is fitted on about ``sample_rows`` of them.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    chosen = sampled(labels.where(F.col(id_column).isNotNull()), id_column, sample_rows)
    joined = texts.where(F.col("text").isNotNull()).join(
        F.broadcast(chosen.withColumnRenamed(id_column, "labelled")), F.col("doc_id") == F.col("labelled"))
    known = joined.select("text", F.array(*[c.cast("double") for c in categories.values()]).alias("labels"))
    rows, found = gather_sample(known.where(~F.exists("labels", lambda x: x.isNull())))
    models = fit_chain(rows, found.reshape(len(rows), len(categories)))
    names = [f"p_{name}" for name in categories]
    scored = texts.mapInArrow(_predict(models, names), f"doc_id {kind}, " + ", ".join(f"{n} double" for n in names))
    return (scored.withColumn("toxic", (F.col(names[-1]) >= flag_from) & F.lit(len(rows) > 0))
            .withColumnRenamed("doc_id", id_column))
