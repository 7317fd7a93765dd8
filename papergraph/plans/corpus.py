"""Jobs over the metadata dump: current records, the working corpus, paper columns."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import papers, stats
from papergraph.operators.common import materialize
from papergraph.session import run_dir
from papergraph.sources import storage
from papergraph.sources.tables import read_table


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "paper_meta")


def current_records(spark: SparkSession, tables_dir: str, fields=papers.CORE_FIELDS) -> DataFrame:
    """Current record per paper id with ``fields`` (the core fields by default) and n_versions."""
    return papers.current_papers(_meta(spark, tables_dir), fields)


def current_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per paper id: the latest update, then most versions."""
    return papers.current_papers_table(_meta(spark, tables_dir))


def corpus(spark: SparkSession, tables_dir: str, codes=papers.LEARNING_CODES,
           after: int = papers.AFTER_YEAR) -> DataFrame:
    """The working corpus computed from the dump, checkpointed for reuse.

    Most jobs use it several times (joins, id sets, counts); the checkpoint
    keeps the dump aggregation from running once per use.
    """
    return materialize(papers.select_corpus(current_records(spark, tables_dir), codes, after))


def select_corpus_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      codes=papers.LEARNING_CODES, after: int = papers.AFTER_YEAR) -> DataFrame:
    """Build and store the working corpus; returns the stored table.

    Writes the selected papers as Parquet keyed by id (replacing an earlier
    copy) and a small report with the counts of dump records read, distinct
    ids, records in the categories and records past the year filter.
    """
    out_dir = out_dir or run_dir(spark, "corpus")
    meta = _meta(spark, tables_dir)
    selected = papers.select_corpus(papers.current_papers(meta, papers.CORE_FIELDS), codes, after)
    selected.repartition("id").sortWithinPartitions("id").write.mode("overwrite").parquet(
        f"{out_dir}/papers")
    report = papers.corpus_counts(meta, codes, after).first().asDict()
    stored = spark.read.parquet(f"{out_dir}/papers")
    report["selected"] = stored.count()
    storage.write_marker(spark, f"{out_dir}/report.json", json.dumps(report, sort_keys=True))
    return stored


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows, distinct ids, rows in the learning categories and rows also past the year filter."""
    return papers.corpus_counts(_meta(spark, tables_dir))


def papers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current papers in the learning categories per year of their last version (null year kept)."""
    return papers.papers_per_year(current_records(spark, tables_dir))


def category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus papers per category code and year, with their share of the year."""
    return papers.category_trends(corpus(spark, tables_dir))


def submitter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers and the first and last year of activity per submitter, over the whole dump."""
    return papers.submitter_activity(current_records(spark, tables_dir))


def latest_version_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper: last version's created text, its year and calendar date, and version count."""
    return papers.latest_version_dates(current_records(spark, tables_dir))


def clean_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper: the abstract cleaned for TF-IDF (lower case, no URLs, ASCII letters and digits)."""
    return papers.clean_abstracts(current_records(spark, tables_dir))


def split_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author name of each paper, in list order."""
    return papers.split_authors(current_records(spark, tables_dir))


def expand_categories(spark: SparkSession, tables_dir: str,
                      prefixes=papers.LEARNING_CODES) -> DataFrame:
    """Taxonomy codes starting with any of the prefixes: the category filter list."""
    return papers.expand_categories(read_table(spark, tables_dir, "taxonomy"), prefixes)


def filter_categories_exact(spark: SparkSession, tables_dir: str,
                            prefixes=papers.LEARNING_CODES) -> DataFrame:
    """Papers carrying a chosen code as a whole code, with the matching codes."""
    codes = expand_categories(spark, tables_dir, prefixes)
    return papers.filter_categories_exact(current_records(spark, tables_dir), codes)


def trial_corpus(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n corpus papers by id, ranked: a small fixed trial corpus."""
    return papers.trial_corpus(corpus(spark, tables_dir), n)


def abstract_length_stats(spark: SparkSession, tables_dir: str, unit: str = "chars") -> DataFrame:
    """Mean, median, spread and 1st/99th percentiles of corpus abstract lengths."""
    return stats.length_stats(corpus(spark, tables_dir), "abstract", unit)


def abstract_length_histogram(spark: SparkSession, tables_dir: str, bins: int = 200) -> DataFrame:
    """Equal-width histogram of corpus abstract lengths, empty bins included."""
    return stats.length_histogram(corpus(spark, tables_dir), "abstract", bins)


def approx_length_quantiles(spark: SparkSession, tables_dir: str,
                            qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate quantiles of abstract length over all current papers (one sketch pass)."""
    return stats.approx_length_quantiles(current_records(spark, tables_dir), "abstract", qs)
