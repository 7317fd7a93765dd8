"""Input tables of the paper pipeline, read from one folder of Parquet files.

Each table is a Parquet file or folder named ``<name>.parquet`` inside the
folder given by the caller.  Only the columns a job selects are read: the
scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "paper_meta",      # metadata dump, one record per dump line
    "meta_feed",       # feed of changed and new records (JSON text per line)
    "api_responses",   # stored answers of the citation lookup service
    "paper_vectors",   # one embedding per abstract
    "topic_shares",    # document-topic shares of the fitted topic model
    "topic_words",     # topic-term weights of the same model
    "lexicon",         # word forms with lemma and part of speech
    "stop_words",      # stop-word lists
    "taxonomy",        # category codes and names
    "sentence_encoder",  # one row: an ONNX file and its word pieces
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
