"""Text-preparation jobs over the stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each function takes the session and the folder of the tables, applies one
operator with its production settings to the whole table and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm import (alignment, decontaminate, langid, mixing, neardup, ngrams, quality, search, setjoin,
                            tokens, toxicity, warc, weaklabels)
from papergraph.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    return decontaminate.contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).drop("text_key")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each document, by its two-word shingles."""
    return neardup.near_duplicates(read_table(spark, tables, "documents"), width=2)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measurements and failed rules of each document, and whether the web policy keeps it."""
    ledger = quality.rule_ledger(read_table(spark, tables, "documents"))
    base_failed = ~quality.passes(quality.BASE_POLICY)
    return (ledger.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & quality.passes(quality.WEB_POLICY)))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as packed token ids and report each document's place, as read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.read_tokens(tokens.write_tokens(read_table(spark, tables, "documents"), path, end_id=2))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages into seekable WARC archives and report their records, as read back."""
    return warc.read_archives(warc.write_archives(read_table(spark, tables, "pages")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return langid.identify_languages(docs, learn_from=part != 2)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of each document, learnt from the votes of heuristic labellers."""
    return weaklabels.score_quality(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities that each document is heavily toxic, toxic by typical words of its language, or toxic at all."""
    docs = read_table(spark, tables, "documents")
    labels = toxicity.grade_labels(docs, read_table(spark, tables, "labels").select("doc_id", "toxic"))
    return toxicity.score_toxicity(
        docs, labels, {"heavy": F.col("heavy"), "marked": F.col("marked"), "toxic": F.col("toxic") == 1})


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each document is under a language model of six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return ngrams.score_texts(read_table(spark, tables, "documents"), learn_from=part != 2)


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    definitions = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            definitions.append(f.read())
    texts, _ = alignment.align_tokens(read_table(spark, tables, "documents"), *definitions)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return texts.withColumn("groups_sha256", digest).drop("groups")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(search.build_index(read_table(spark, tables, "documents")), read_table(spark, tables, "benchmark"))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of each document by links of 90 % shared three-word shingles."""
    return setjoin.join_similar(read_table(spark, tables, "documents"))
