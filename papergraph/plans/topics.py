"""Jobs over the stored topic model (topic_shares, topic_words) and the topic corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import textprep, topics
from papergraph.plans.corpus import corpus, current_records
from papergraph.session import run_dir
from papergraph.sources import files
from papergraph.sources.tables import read_table


def _words(spark, tables_dir):
    return read_table(spark, tables_dir, "topic_words")


def _shares(spark, tables_dir):
    return read_table(spark, tables_dir, "topic_shares")


def _stop(spark, tables_dir, name="long"):
    return read_table(spark, tables_dir, "stop_words").filter(F.col("list") == name).select("word")


def _lexicon(spark, tables_dir):
    return read_table(spark, tables_dir, "lexicon")


# -- stored model -------------------------------------------------------------


def topic_top_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n heaviest terms of each stored topic with their probabilities."""
    return topics.topic_top_terms(_words(spark, tables_dir), n)


def topic_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A one-line keyword label per stored topic: its top terms joined in rank order."""
    return topics.topic_keywords(_words(spark, tables_dir), n)


def dominant_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper's dominant stored topic, its rounded share and the topic keywords."""
    kw = topics.topic_keywords(_words(spark, tables_dir), 10)
    return topics.dominant_topics(_shares(spark, tables_dir), kw)


def topic_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers dominated by each topic, largest first."""
    return topics.topic_sizes(dominant_topics(spark, tables_dir))


def representative_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic the paper it dominates most strongly, with keywords and text."""
    return topics.representative_papers(dominant_topics(spark, tables_dir),
                                        current_records(spark, tables_dir))


def paper_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus papers with their dominant topic, stored as a headed CSV table."""
    table = topics.paper_topics(corpus(spark, tables_dir), dominant_topics(spark, tables_dir))
    out_dir = out_dir or run_dir(spark, "paper_topics")
    files.write_csv(table, out_dir)
    return files.read_csv(spark, out_dir, "id string, Dominant_Topic int, title string")


def topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many corpus papers each topic dominates per year, and its share of the year."""
    return topics.topic_trends(corpus(spark, tables_dir), dominant_topics(spark, tables_dir))


def topic_term_relevance(spark: SparkSession, tables_dir: str, lam: float = 0.6) -> DataFrame:
    """Terms ranked by relevance within each stored topic."""
    return topics.term_relevance(_words(spark, tables_dir), lam)


def topic_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between every pair of stored topics."""
    return topics.topic_distances(_words(spark, tables_dir))


def topic_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the corpus each stored topic accounts for."""
    return topics.topic_prevalence(_shares(spark, tables_dir))


def topic_coherence(spark: SparkSession, tables_dir: str, n: int = 20, window: int = 110) -> DataFrame:
    """C_v coherence of the stored topics over the noun-phrase corpus."""
    top = topics.topic_top_terms(_words(spark, tables_dir), n).select("topic", "term")
    prepared = textprep.prepare_topic_corpus(corpus(spark, tables_dir), "noun_phrases",
                                             _stop(spark, tables_dir), _lexicon(spark, tables_dir))
    return topics.coherence(top, prepared.lemmas, "lemmas", window)


# -- corpus preparation -------------------------------------------------------


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent-free lower-case word tokens of each corpus abstract, stop words removed."""
    return textprep.word_tokens(corpus(spark, tables_dir), _stop(spark, tables_dir))


def noun_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered noun phrases of each corpus abstract, found with the lexicon."""
    return textprep.noun_phrases(corpus(spark, tables_dir), _lexicon(spark, tables_dir))


def learn_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5,
                  threshold: float = 100.0) -> DataFrame:
    """Adjacent word pairs of the corpus scoring as collocations."""
    base = textprep.word_tokens(corpus(spark, tables_dir), None)
    return textprep.learn_phrases(base, "tokens", min_count, threshold)


def phrase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus tokens with learned two- and four-word phrases merged."""
    docs = corpus(spark, tables_dir)
    base = textprep.word_tokens(docs, None)
    pairs1, pairs2 = textprep.phrase_tables(base)
    tokens = textprep.remove_listed(base, "tokens", _stop(spark, tables_dir))
    return textprep.apply_phrases(textprep.apply_phrases(tokens, "tokens", pairs1), "tokens", pairs2)


def _abstract_corpus(spark, tables_dir, source="abstracts"):
    return textprep.prepare_topic_corpus(corpus(spark, tables_dir), source,
                                         _stop(spark, tables_dir), _lexicon(spark, tables_dir))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase tokens reduced to lemmas of content words."""
    return _abstract_corpus(spark, tables_dir).lemmas


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus dictionary: each term with a dense id and its frequencies."""
    return _abstract_corpus(spark, tables_dir).vocabulary


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per corpus paper keyed by vocabulary id."""
    return _abstract_corpus(spark, tables_dir).bow


def prepare_topic_corpus(spark: SparkSession, tables_dir: str, source: str = "noun_phrases",
                         out_dir: str | None = None) -> DataFrame:
    """Build a topic corpus and store it with its vocabulary and pair tables."""
    prepared = _abstract_corpus(spark, tables_dir, source)
    out_dir = out_dir or run_dir(spark, f"topic_corpus_{source}")
    prepared.vocabulary.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    prepared.pairs1.write.mode("overwrite").parquet(f"{out_dir}/pairs1")
    prepared.pairs2.write.mode("overwrite").parquet(f"{out_dir}/pairs2")
    prepared.bow.write.mode("overwrite").parquet(f"{out_dir}/bow")
    return spark.read.parquet(f"{out_dir}/bow")
