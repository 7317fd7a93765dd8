"""Similarity jobs: embedding neighbours and exact TF-IDF pairs of corpus papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papergraph.functions import text
from papergraph.operators import embedding, wordpieces
from papergraph.operators import similarity as S
from papergraph.operators.citations import edge_endpoints
from papergraph.plans.corpus import corpus
from papergraph.operators.common import materialize
from papergraph.operators.papers import select_corpus
from papergraph.session import run_dir
from papergraph.sources import files, storage
from papergraph.sources.tables import read_table

SIMILAR_EDGE_SCHEMA = "Source string, Target string, Weight double"
PAIR_SCHEMA = "i string, j string, dot double"


def _stop(spark, tables_dir):
    return S.stop_list(read_table(spark, tables_dir, "stop_words"), "long")


def corpus_vectors(spark: SparkSession, tables_dir: str, papers: DataFrame | None = None) -> DataFrame:
    """Valid embeddings of corpus papers: (id, embedding)."""
    papers = papers if papers is not None else corpus(spark, tables_dir)
    vectors = S.valid_vectors(read_table(spark, tables_dir, "paper_vectors"))
    return vectors.join(papers.select("id"), "id", "left_semi")


def similar_edges(spark: SparkSession, tables_dir: str, top_k: int = 100,
                  papers: DataFrame | None = None) -> DataFrame:
    """Each corpus paper linked to its top_k nearest papers: (Source, Target, Weight)."""
    neighbours = S.nearest_neighbours(corpus_vectors(spark, tables_dir, papers), top_k)
    return S.similar_pair_edges(neighbours)


def semantic_similarity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            top_k: int = 100) -> DataFrame:
    """Top-k embedding neighbours as unordered edges, exported with their nodes.

    Writes ``edges`` (Source, Target, Weight) and ``nodes`` (papers touching an
    edge: Id, Label = Id, Title and the other columns but the abstract) as
    headed CSV; returns the stored edges.
    """
    out_dir = out_dir or run_dir(spark, "semantic_similarity")
    papers = corpus(spark, tables_dir)
    edges = similar_edges(spark, tables_dir, top_k, papers)
    files.write_csv(edges, f"{out_dir}/edges")
    stored = files.read_csv(spark, f"{out_dir}/edges", SIMILAR_EDGE_SCHEMA)
    touching = papers.join(edge_endpoints(stored), "id", "left_semi")
    nodes = touching.select(F.col("id").alias("Id"), F.col("id").alias("Label"), F.col("title").alias("Title"),
                            "authors", "submitter", "category", "version", "year")
    files.write_csv(nodes, f"{out_dir}/nodes")
    return stored


def approx_nearest_papers(spark: SparkSession, tables_dir: str, k: int = 10, group_size: int = 1024,
                          near: int = 8) -> DataFrame:
    """About the ten nearest papers of each corpus paper: (paper_id, neighbour, cosine, rank).

    Each paper is compared with the members of the ``near`` groups of vectors
    nearest to it, not with the whole corpus.  Ranked by cosine, ties to the smaller id.
    """
    found = S.nearest_neighbours(corpus_vectors(spark, tables_dir), k, group_size, near=near, exact=False)
    order = Window.partitionBy("paper").orderBy(F.col("cosine").desc(), "neighbour")
    return found.select(F.col("paper").alias("paper_id"), "neighbour", "cosine", F.row_number().over(order).alias("rank"))


def lexical_tokens(spark: SparkSession, tables_dir: str, papers: DataFrame | None = None) -> DataFrame:
    """Cleaned abstract tokens of corpus papers, long stop list removed."""
    papers = papers if papers is not None else corpus(spark, tables_dir)
    return S.lexical_tokens(papers, _stop(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts per corpus paper, the input of TF-IDF."""
    return S.term_frequencies(lexical_tokens(spark, tables_dir)).select(
        "id", "term", F.col("tf").cast("long"))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every corpus paper."""
    papers = corpus(spark, tables_dir)
    n_docs = papers.count()
    return S.tfidf_vectors(S.term_frequencies(lexical_tokens(spark, tables_dir, papers)), n_docs)


def hashed_term_frequencies(spark: SparkSession, tables_dir: str, num_features: int = 262_144) -> DataFrame:
    """Term counts of each corpus paper folded into hashed buckets (a sparse vector)."""
    return S.hashed_term_frequencies(lexical_tokens(spark, tables_dir), num_features)


def lexical_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Corpus paper pairs whose TF-IDF cosine exceeds the threshold (not stored)."""
    return S.lexical_pairs(tfidf_vectors(spark, tables_dir), threshold)


def lexical_similarity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           threshold: float = 0.5) -> DataFrame:
    """All corpus pairs with TF-IDF cosine above ``threshold``, stored as Parquet sorted by i, j."""
    out_dir = out_dir or run_dir(spark, "lexical_similarity")
    pairs = lexical_pairs(spark, tables_dir, threshold)
    pairs.orderBy("i", "j").write.mode("overwrite").parquet(f"{out_dir}/pairs")
    return spark.read.parquet(f"{out_dir}/pairs")


def parquet_to_csv(spark: SparkSession, src: str, dst: str, schema: str) -> DataFrame:
    """Rewrite Parquet parts as headed CSV parts (one per input part with rows); read back typed."""
    whole = spark.newSession()  # with settings of its own, by which a task reads one file, neither packed nor split
    whole.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        whole.conf.set(f"spark.sql.files.{setting}", 1 << 40)
    files.write_csv(whole.read.parquet(src), dst)
    return files.read_csv(spark, dst, schema)


def similarity_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored lexical pairs exported as headed CSV; returns the rows read back."""
    out_dir = out_dir or run_dir(spark, "similarity_export")
    lexical_similarity_job(spark, tables_dir, f"{out_dir}/lexical")
    return parquet_to_csv(spark, f"{out_dir}/lexical/pairs", f"{out_dir}/csv", PAIR_SCHEMA)


def embed_abstracts(spark: SparkSession, tables_dir: str, dim: int = 64, factory=None) -> DataFrame:
    """One vector per cleaned corpus abstract from a supplied encoder factory.

    The default encoder hashes tokens to seeded random vectors (deterministic,
    not semantic); pass a factory for a trained encoder.
    """
    factory = factory or embedding.hashing_encoder_factory(dim)
    docs = corpus(spark, tables_dir).select("id", text.clean_text(F.col("abstract")).alias("clean"))
    return embedding.embed_documents(docs.repartition("id"), "id", "clean", factory, dim)


def embed_abstracts_onnx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, n_tokens, embedding) of every corpus abstract by the encoder of the ``sentence_encoder`` table."""
    encoder = read_table(spark, tables_dir, "sentence_encoder").first()  # a table of one row
    docs = corpus(spark, tables_dir).select("id", F.col("abstract").alias("text"))
    return wordpieces.encode_texts(docs, encoder["model"], encoder["pieces"])


#: After so many runs the neighbour lists are written whole again, to keep reads short.
RUNS_PER_COPY = 20


def stored_neighbours(spark: SparkSession, store: str) -> DataFrame:
    """The neighbour lists kept in ``store``: each paper's rows of the last run that wrote it."""
    last = max(int(name) for name in storage.list_names(spark, f"{store}/commits"))
    first = int(storage.read_marker(spark, f"{store}/commits/{last}"))
    rows = spark.read.option("basePath", f"{store}/lists").parquet(
        *[f"{store}/lists/run={run}" for run in range(first, last + 1)])
    newest = F.max("run").over(Window.partitionBy("paper"))
    return (rows.withColumn("newest", newest).where("run = newest AND neighbour IS NOT NULL")
            .select("paper", "neighbour", "cosine", "score", "rank"))


def refresh_neighbour_store(vectors: DataFrame, store: str, top_k: int = 100) -> None:
    """Bring the neighbour lists kept in ``store`` in line with ``vectors`` (id, embedding).

    The store remembers the papers of its last run with a hash of each vector,
    so papers may enter, leave, return or change between runs.  A run writes
    only the lists that changed, and an empty entry for each paper that left,
    as a new part; readers see it once its commit file exists.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("id", "embedding", F.xxhash64("embedding").alias("print")))
    runs = [int(name) for name in storage.list_names(spark, f"{store}/commits")]
    run = max(runs) + 1 if runs else 0
    if runs:
        first = int(storage.read_marker(spark, f"{store}/commits/{run - 1}"))
        lists = materialize(stored_neighbours(spark, store))
        changed = materialize(S.changed_neighbours(
            lists, spark.read.parquet(f"{store}/papers/run={run - 1}"), vectors, top_k))
        if changed.isEmpty():
            return
        if run - first >= RUNS_PER_COPY:
            changed = lists.join(changed.select("paper").distinct(), "paper", "left_anti").unionByName(changed)
            first = run
    else:
        first, changed = 0, S.nearest_neighbours(vectors, top_k, with_score=True)
    changed.write.mode("overwrite").parquet(f"{store}/lists/run={run}")
    vectors.select("id", "print").write.mode("overwrite").parquet(f"{store}/papers/run={run}")
    storage.write_marker(spark, f"{store}/commits/{run}", str(first))


def similar_pairs_refresh(spark: SparkSession, tables_dir: str, store: str | None = None,
                          top_k: int = 100) -> DataFrame:
    """Similarity edges kept current after the feed, rescoring only changed papers.

    A new store starts from the corpus of the dump.  Each run takes in the feed
    lines that arrived since, applies the corpus rules to the current records
    and updates the lists of the papers concerned.  The edges equal a full
    rebuild over the current corpus.
    """
    from papergraph.plans.feeds import current_records_after_feed

    store = store or run_dir(spark, "similar_refresh")
    if not storage.exists(spark, f"{store}/commits"):
        refresh_neighbour_store(corpus_vectors(spark, tables_dir), store, top_k)
    papers = select_corpus(current_records_after_feed(spark, tables_dir, f"{store}/feed"))
    refresh_neighbour_store(corpus_vectors(spark, tables_dir, papers), store, top_k)
    return S.similar_pair_edges(stored_neighbours(spark, store))


def author_recommendations_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every author of the corpus, the ``n`` papers most similar to their own work."""
    papers = corpus(spark, tables_dir)
    edges = materialize(similar_edges(spark, tables_dir, papers=papers))
    return S.author_recommendations(papers, edges, n)
