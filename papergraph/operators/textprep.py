"""Corpus preparation for topic models: tokens, noun phrases, collocations, lemmas, counts.

Per-document steps are array expressions inside one projection.  Steps that
need a lookup table (part-of-speech tags, collocations, lemmas) explode the
tokens with their positions, join the table -- broadcast when its size is
bounded -- and regroup by paper id in position order.  The paper tables are
already hash-partitioned by id, so the regroup adds no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.functions import text
from papergraph.operators.common import bounded_broadcast, materialize, ordered_index, small_list

CONTENT_POS = ("NOUN", "ADJ", "VERB", "ADV")
_SEP = "\u0001"


# --------------------------------------------------------------------------
# Stop words


def remove_listed(docs: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Drop tokens listed in ``words`` (column ``word``), keeping order and repeats.

    A short list is folded into the expression; a long one is joined.
    """
    listed = small_list(words, "word")
    if listed is not None:
        return docs.withColumn(column, text.drop_listed(F.col(column), listed))
    table = words.select(F.col("word").alias("__form"), F.lit(True).alias("__hit")).distinct()
    return _map_tokens(docs, column, table, lambda tok, hit: F.when(hit.isNull(), tok))


def _map_tokens(docs: DataFrame, column: str, table: DataFrame, fn, key: str = "__form") -> DataFrame:
    """Replace each token by ``fn(token, table value)`` (null drops it), in order.

    ``table`` has the join key ``key`` and one value column.
    """
    value_col = [c for c in table.columns if c != key][0]
    others = [c for c in docs.columns if c not in ("id", column)]
    exploded = docs.select("id", *others, F.posexplode_outer(column).alias("__pos", "__tok"))
    joined = exploded.join(bounded_broadcast(table), F.col("__tok") == F.col(key), "left")
    mapped = fn(F.col("__tok"), F.col(value_col))
    item = F.when(F.col("__pos").isNotNull(), F.struct(F.col("__pos").alias("p"), mapped.alias("v")))
    grouped = joined.groupBy("id").agg(*[F.first(c).alias(c) for c in others],
                                       F.array_sort(F.collect_list(item)).alias("__items"))
    values = F.filter(F.transform("__items", lambda s: s.getField("v")), lambda v: v.isNotNull())
    return grouped.withColumn(column, values).drop("__items").select(docs.columns)


# --------------------------------------------------------------------------
# Word tokens


def word_tokens(corpus: DataFrame, stop_words: DataFrame | None, source: Column | None = None) -> DataFrame:
    """(id, tokens): accent-free lower-case letter tokens of 2-15 characters,
    stop words removed when a list is given."""
    src = source if source is not None else F.col("abstract")
    docs = corpus.select("id", text.word_tokens(F.coalesce(src, F.lit(""))).alias("tokens"))
    if stop_words is None:
        return docs
    return remove_listed(docs, "tokens", stop_words)


# --------------------------------------------------------------------------
# Noun phrases

_WORD = r"[\p{L}\p{Nd}'-]+"
_TOKEN = r"[\p{L}\p{Nd}'-]+|[^\s\p{L}\p{Nd}'-]"


def tag_table(lexicon: DataFrame) -> DataFrame:
    """One tag letter per form: N(oun) if any row says NOUN, else A(dj), else
    D(et), else O for the first other tag."""
    rank = (F.when(F.col("pos") == "NOUN", 0).when(F.col("pos") == "ADJ", 1)
            .when(F.col("pos") == "DET", 2).otherwise(3))
    best = lexicon.groupBy("form").agg(F.min(F.struct(rank.alias("r"), F.col("pos"))).alias("b"))
    letter = (F.when(F.col("b.r") == 0, "N").when(F.col("b.r") == 1, "A")
              .when(F.col("b.r") == 2, "D").otherwise("O"))
    return best.select(F.col("form").alias("__form"), letter.alias("__tag"))


def _phrase_labels(tags: Column) -> Column:
    """Label each tag letter S (starts a phrase), C (continues one) or leaves it.

    A phrase is a maximal run shaped D? A* N+ that does not cross other
    tokens.  A D or A belongs to a phrase when the next non-A token is an N;
    a phrase starts at such a D, at such an A not preceded by A or D, and at
    an N not preceded by a phrase member.
    """
    t = F.regexp_replace(tags, r"D(?=A*N)", "S")
    t = F.regexp_replace(t, r"(?<![ADS])A(?=A*N)", "S")
    t = F.regexp_replace(t, r"(?<![ADNS])N", "S")
    t = F.regexp_replace(t, r"A(?=A*N)", "C")
    return F.regexp_replace(t, r"N", "C")


def noun_phrases(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, phrases): noun phrases of each lower-cased abstract, in text order."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col("abstract"), F.lit(""))), F.lit(_TOKEN), 0)
    docs = corpus.select("id", tokens.alias("__toks"))
    exploded = docs.select("id", F.posexplode_outer("__toks").alias("__pos", "__tok"))
    joined = exploded.join(bounded_broadcast(tag_table(lexicon)), F.col("__tok") == F.col("__form"), "left")
    tag = (F.when(~F.col("__tok").rlike("^" + _WORD + "$"), F.lit("P"))
           .otherwise(F.coalesce(F.col("__tag"), F.lit("N"))))
    item = F.when(F.col("__pos").isNotNull(),
                  F.struct(F.col("__pos").alias("p"), F.col("__tok").alias("w"), tag.alias("t")))
    grouped = joined.groupBy("id").agg(F.array_sort(F.collect_list(item)).alias("__items"))
    words = F.transform("__items", lambda s: s.getField("w"))
    tags = F.array_join(F.transform("__items", lambda s: s.getField("t")), "")
    labelled = grouped.select("id", words.alias("__w"), F.split(_phrase_labels(tags), "").alias("__l"))
    pieces = F.zip_with("__w", "__l", lambda w, l: (
        F.when(l == "S", F.concat(F.lit(_SEP), w)).when(l == "C", F.concat(F.lit(" "), w))
        .otherwise(F.lit(_SEP))))
    joined_text = F.array_join(pieces, "")
    phrases = F.filter(F.split(joined_text, _SEP), lambda p: p != "")
    return labelled.select("id", F.when(F.size("__w") > 0, phrases)
                           .otherwise(F.array().cast("array<string>")).alias("phrases"))


# --------------------------------------------------------------------------
# Collocations


def _adjacent_pairs(tokens: Column) -> Column:
    n = F.size(tokens)
    nxt = F.slice(tokens, 2, F.greatest(n - 1, F.lit(0)))
    pairs = F.zip_with(tokens, nxt, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.filter(pairs, lambda p: p.getField("b").isNotNull())


def learn_phrases(docs: DataFrame, column: str = "tokens", min_count: int = 5,
                  threshold: float = 100.0) -> DataFrame:
    """Adjacent token pairs scoring above ``threshold``: (left, right, n, score).

    score = (n(a,b) - min_count) * V / (n(a) n(b)), V = distinct tokens plus
    distinct adjacent pairs.  Unigram and pair counts are partial aggregates;
    with a non-negative threshold only pairs seen more than ``min_count``
    times can pass, so the rest are dropped before the joins.
    """
    uni = (docs.select(F.explode(column).alias("a")).groupBy("a")
           .agg(F.count(F.lit(1)).alias("na")))
    pairs = (docs.select(F.explode(_adjacent_pairs(F.col(column))).alias("p"))
             .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    vocab = uni.count() + pairs.count()
    cand = pairs.filter(F.col("n") > min_count) if threshold >= 0 else pairs
    left = uni.select(F.col("a"), F.col("na"))
    right = uni.select(F.col("a").alias("b"), F.col("na").alias("nb"))
    scored = cand.join(left, "a").join(right, "b").withColumn(
        "score", (F.col("n") - min_count) * F.lit(float(vocab)) / (F.col("na").cast("double") * F.col("nb")))
    out = scored.filter(F.col("score") > threshold).select(
        F.col("a").alias("left"), F.col("b").alias("right"), F.col("n").cast("long"), "score")
    return out


def apply_phrases(docs: DataFrame, column: str, phrases: DataFrame) -> DataFrame:
    """Merge listed pairs left to right: a pair at i is joined with '_' and both
    tokens are consumed.  In a run of consecutive matching positions the first,
    third, fifth ... are merged, which a regular expression finds on the
    match-flag string.

    Each token is exploded once with its successor, the pair table is joined
    (broadcast when its size is bounded) and the tokens regroup per paper in
    position order together with their match flags.
    """
    table = phrases.select(F.col("left").alias("__l"), F.col("right").alias("__r")).distinct()
    table = bounded_broadcast(table.withColumn("__hit", F.lit(True)))
    others = [c for c in docs.columns if c not in ("id", column)]
    toks = F.col(column)
    with_next = F.zip_with(toks, F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                           lambda a, b: F.struct(a.alias("t"), b.alias("n")))
    ex = docs.select("id", *others, F.posexplode_outer(with_next).alias("__i", "__p"))
    j = ex.join(table, (F.col("__p.t") == F.col("__l")) & (F.col("__p.n") == F.col("__r")), "left")
    flag = F.when(F.col("__hit").isNotNull(), F.lit("1")).otherwise(F.lit("0"))
    item = F.when(F.col("__i").isNotNull(),
                  F.struct(F.col("__i").alias("i"), F.col("__p.t").alias("t"), flag.alias("f")))
    g = j.groupBy("id").agg(*[F.first(c).alias(c) for c in others],
                            F.array_sort(F.collect_list(item)).alias("__items"))
    # the last token has no successor, so its flag is always 0
    flags = F.array_join(F.transform("__items", lambda s: s.getField("f")), "")
    # Each token takes the flag of the one before it: it is appended to that one or starts a piece of its own.
    follows = F.split(F.concat(F.lit("0"), F.regexp_replace(flags, "11", "10")), "")
    pieces = F.zip_with(F.transform("__items", lambda s: s.getField("t")), follows,
                        lambda t, f: F.concat(F.when(f == "1", F.lit("_")).otherwise(F.lit(_SEP)), t))
    merged = F.slice(F.split(F.array_join(pieces, ""), _SEP), 2, 1 << 30)
    return g.withColumn(column, merged).select(docs.columns)


# --------------------------------------------------------------------------
# Lemmas


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """Per form: the lemma of its first content tag (NOUN, ADJ, VERB, ADV), or
    null when the form has rows but no content tag."""
    rank = F.when(F.col("pos") == "NOUN", 0).when(F.col("pos") == "ADJ", 1) \
        .when(F.col("pos") == "VERB", 2).when(F.col("pos") == "ADV", 3)
    best = lexicon.groupBy("form").agg(
        F.min(F.when(rank.isNotNull(), F.struct(rank.alias("r"), F.col("lemma")))).alias("b"))
    return best.select(F.col("form").alias("__form"),
                       F.struct(F.col("b.lemma").alias("lemma")).alias("__lemma"))


def lemmatize(docs: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Tokens to lemmas of content words; unknown tokens stay, non-content forms go."""
    def pick(tok, hit):
        return F.when(hit.isNull(), tok).otherwise(hit.getField("lemma"))
    return _map_tokens(docs, column, lemma_table(lexicon), pick)


# --------------------------------------------------------------------------
# Dictionary and counts


def term_counts(docs: DataFrame, column: str) -> DataFrame:
    """(id, term, n): occurrences of each term in each paper."""
    return (docs.select("id", F.explode(column).alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("n")))


def build_vocabulary(counts: DataFrame, min_df: int = 1, max_terms: int | None = None) -> DataFrame:
    """(term, term_id, n, df): ids are dense ranks by n descending, then term.

    Nothing is pruned by default; ``min_df`` drops rare terms and
    ``max_terms`` keeps the most frequent ones, to bound a model's size.
    """
    per_term = counts.groupBy("term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df"))
    if min_df > 1:
        per_term = per_term.filter(F.col("df") >= min_df)
    indexed = ordered_index(per_term, [F.col("n").desc(), F.col("term")], "term_id")
    if max_terms is not None:
        indexed = indexed.filter(F.col("term_id") < max_terms)
    return indexed.select("term", F.col("term_id").cast("int"), F.col("n").cast("long"),
                          F.col("df").cast("long"))


def bag_of_words(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, term_id, term, n) for every term a paper holds."""
    return counts.join(vocab.select("term", "term_id"), "term").select(
        "id", "term_id", "term", F.col("n").cast("long"))


class TopicCorpus:
    """A prepared topic-model corpus and the tables it was built with.

    ``tokens`` and ``lemmas`` are (id, tokens) and (id, lemmas); the
    dictionary and the counts are built (and stored) only when first used.
    """

    def __init__(self, tokens: DataFrame, lemmas: DataFrame, pairs1: DataFrame, pairs2: DataFrame,
                 vocabulary: DataFrame | None = None):
        self.tokens = tokens
        self.lemmas = lemmas
        self.pairs1 = pairs1
        self.pairs2 = pairs2
        self._vocabulary = vocabulary
        self._bow = None

    @property
    def counts(self) -> DataFrame:
        return term_counts(self.lemmas, "lemmas")

    @property
    def vocabulary(self) -> DataFrame:
        """(term, term_id, n, df)."""
        if self._vocabulary is None:
            self._vocabulary = materialize(build_vocabulary(self.counts))
        return self._vocabulary

    @property
    def bow(self) -> DataFrame:
        """(id, term_id, term, n)."""
        if self._bow is None:
            self._bow = bag_of_words(self.counts, self.vocabulary)
        return self._bow


def phrase_tables(base: DataFrame, min_count: int = 5, threshold: float = 100.0):
    """Both collocation tables learned on tokens before stop-word removal."""
    pairs1 = materialize(learn_phrases(base, "tokens", min_count, threshold))
    merged = materialize(apply_phrases(base, "tokens", pairs1))
    pairs2 = materialize(learn_phrases(merged, "tokens", min_count, threshold))
    return pairs1, pairs2


def prepared_text(corpus: DataFrame, source: str, lexicon: DataFrame) -> DataFrame:
    """(id, abstract): the text a topic corpus starts from.

    ``abstracts`` uses the abstract; ``noun_phrases`` the paper's noun phrases
    joined by single spaces as flat text.
    """
    if source == "abstracts":
        return corpus.select("id", "abstract")
    if source == "noun_phrases":
        np_ = noun_phrases(corpus, lexicon)
        return np_.select("id", F.array_join("phrases", " ").alias("abstract"))
    raise ValueError(f"unknown source {source!r}")


def prepare_topic_corpus(corpus: DataFrame, source: str, stop_words: DataFrame,
                         lexicon: DataFrame, min_count: int = 5, threshold: float = 100.0,
                         pairs=None, vocabulary: DataFrame | None = None) -> TopicCorpus:
    """Tokens, collocations, lemmas, dictionary and counts in one composition.

    With ``pairs`` and ``vocabulary`` given (a stored model's tables) the same
    preparation is applied to new papers; unknown terms are dropped.
    """
    texts = prepared_text(corpus, source, lexicon)
    base = materialize(word_tokens(texts, None))
    if pairs is None:
        pairs1, pairs2 = phrase_tables(base, min_count, threshold)
    else:
        pairs1, pairs2 = pairs
    tokens = remove_listed(base, "tokens", stop_words)
    tokens = apply_phrases(apply_phrases(tokens, "tokens", pairs1), "tokens", pairs2)
    lemmas = materialize(lemmatize(tokens.withColumnRenamed("tokens", "lemmas"), "lemmas", lexicon))
    return TopicCorpus(tokens, lemmas, pairs1, pairs2, vocabulary)
