"""Find benchmark passages in documents by a prefix-filtered join over item-sized windows.

An item's windows are its runs of ``window`` consecutive words; a shorter item
is one window.  A document holds a window only if it holds all of its words, so
one necessary word is enough to find every candidate: the window's rarest word
in the documents.  Where it occurs, its place in the window fixes where the
window would start (positional bound) and end (length bound), and the words in
between are compared exactly.

Documents are never shuffled.  The windows are dealt into blocks of bounded
size; each block is broadcast and all documents stream past it, so the work
grows with the documents times the blocks of the benchmark.

Null and blank texts have no words and no hits.  An item without words has no
window; items that share an id count as one; a null item id marks words as hit
but is not listed.  Repeated documents each get their own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from papergraph.llm.exprs import ascii_lower, split_words
from papergraph.operators.common import intermediate_tables, materialize

#: Everything that separates benchmark words: ASCII characters other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Most windows in one broadcast (13 short words each: about 100 MB).
BLOCK_WINDOWS = 400_000


def item_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return split_words(ascii_lower(F.coalesce(text, F.lit(""))), GAPS)


def item_windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct (item_id, window), a window being an array of words."""
    words = items.select(F.col(id_column).cast("string").alias("item_id"), item_words(F.col(text_column)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return (words.where(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), F.lit(window)).alias("window")).distinct())


def _anchored(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word in the documents and that word's place; absent windows go."""
    terms = windows.select("window_id", "window", F.posexplode("window").alias("offset", "anchor"))
    vocabulary = F.broadcast(terms.select(F.col("anchor").alias("word")).distinct())
    counts = (docs.select(F.explode("words").alias("word")).join(vocabulary, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("uses")))
    ranked = terms.join(counts, F.col("anchor") == F.col("word"), "left")
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "anchor", "offset"))
    return (ranked.groupBy("window_id", "window").agg(rarest.alias("r")).where("r.uses > 0")
            .select("window_id", "window", "r.anchor", "r.offset"))


def find_windows(docs: DataFrame, windows: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Every occurrence of ``windows`` (window_id, window) in ``docs`` (key, words).

    Returns key, window_id, start (0-based word) and length.
    """
    blocks = max(1, -(-windows.count() // block_windows))
    found = None
    for block in range(blocks):
        mine = windows.where(F.pmod("window_id", F.lit(blocks)) == block)
        anchors = F.broadcast(materialize(_anchored(docs, mine)))
        start = F.col("pos") - F.col("offset")
        hits = (docs.select("key", "words", F.posexplode("words").alias("pos", "word"))
                .join(anchors, F.col("word") == F.col("anchor"))
                .where((start >= 0) & (start + F.size("window") <= F.size("words")))
                .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
                .select("key", "window_id", start.alias("start"), F.size("window").alias("length")))
        found = hits if found is None else found.unionAll(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20,
                  block_windows: int = BLOCK_WINDOWS, id_column: str = "doc_id", text_column: str = "text",
                  item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How much of each document comes from benchmark items.

    Returns the id, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``n_items`` and ``items_sha256`` (of the sorted, comma-joined ids of the
    items with occurring windows), ``contaminated`` (at least one word in
    ``one_in`` is hit) and ``text_key``, which tells texts of one id apart.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(F.col(text_column)).alias("text_key"),
                        item_words(F.col(text_column)).alias("words"))
    keyed = texts.select(F.struct("doc_id", "text_key").alias("key"), "words")
    owned = materialize(item_windows(items, window, item_id_column, item_text_column)
                        .withColumn("window_id", F.xxhash64("window")))
    hits = materialize(find_windows(keyed, owned.select("window_id", "window").distinct(), block_windows).distinct())

    reach = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("key", "start", "length").distinct()
    end = F.col("start") + F.col("length")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(reach), F.lit(0))), F.lit(0))
    covered = spans.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    named = (hits.select("key", "window_id").distinct().join(owned.select("window_id", "item_id"), "window_id")
             .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("ids")))
    found = covered.join(named, "key", "left").select(
        F.col("key.doc_id").alias("hit_id"), F.col("key.text_key").alias("hit_key"), "n_hit", "ids")

    ids = F.coalesce("ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select(F.col("doc_id").alias(id_column), "n_words", n_hit.cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"), "text_key"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      **options) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    with intermediate_tables(docs.sparkSession):
        marked = contamination(docs, items, id_column=id_column, text_column=text_column, **options)
        bad = marked.where("contaminated").select(F.col(id_column).alias("__id"), F.col("text_key").alias("__key"))
        bad = materialize(bad.distinct(), keep=True)
    return docs.join(bad, docs[id_column].eqNullSafe(F.col("__id"))
                     & (F.xxhash64(docs[text_column]) == F.col("__key")), "left_anti")
