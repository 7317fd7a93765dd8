"""From raw documents to token files for training: five stages, each stored before the next.

Run it with ``run(spark, tables)``, where ``tables`` is the folder that holds the
``documents`` and ``benchmark`` tables; the environment variable ``TOKENIZER_DIR``
names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from papergraph.llm import decontaminate, mixing, neardup, quality, tokens
from papergraph.operators.common import intermediate_tables, materialize
from papergraph.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail a rule of the web policy."""
    return quality.keep_good(docs, quality.WEB_POLICY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.apply_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the corpus as packed token ids; returns each document's place, as read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.read_tokens(tokens.write_tokens(docs, path, end_id=2))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last stage's result."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        with intermediate_tables(spark):
            docs = materialize(stage(spark, docs, tables), keep=True)
    return STAGES[-1][1](spark, docs, tables)
