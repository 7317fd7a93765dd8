"""Paper selection: current records, the working corpus and per-paper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.functions import dates, text
from papergraph.operators.common import bounded_broadcast

# The learning categories and the year cut-off of the working corpus.
LEARNING_CODES = ("cs.LG", "cs.AI", "cs.CV")
AFTER_YEAR = 2018

_RECORD_FIELDS = ("id", "submitter", "authors", "title", "comments", "journal_ref", "doi",
                  "categories", "license", "abstract", "versions", "update_date",
                  "authors_parsed")


# Fields most jobs read; the others (comments, journal_ref, doi, license,
# authors_parsed) are carried only when asked for, so scans can prune them.
CORE_FIELDS = ("id", "title", "authors", "submitter", "categories", "abstract", "versions", "update_date")


def current_papers(meta: DataFrame, fields=None) -> DataFrame:
    """One current record per paper id.

    Among rows of one id the winner has the latest ``update_date``, then the
    most versions, then the smallest title, then the smallest abstract; exact
    repeats count once.  Remaining ties prefer a known submitter, then the
    smallest submitter, authors, categories and versions.  The pick is a
    ``min`` over a struct whose leading fields encode that order, so it
    aggregates partially on the map side and a hot id never gathers its rows
    in one task.  ``fields`` limits the carried columns (the core fields are
    always kept and decide the pick before any other).
    """
    wanted = list(CORE_FIELDS) + [c for c in (fields or _RECORD_FIELDS) if c not in CORE_FIELDS]
    present = [c for c in wanted if c in meta.columns and c != "id"]
    rest = [c for c in present if c not in CORE_FIELDS]
    nv = F.coalesce(F.size("versions"), F.lit(0))
    key = F.struct(
        (-F.unix_date("update_date")).alias("k_date"),
        (-nv).alias("k_versions"),
        F.col("title"), F.col("abstract"),
        F.col("submitter").isNull().alias("k_no_submitter"),
        F.col("submitter"), F.col("authors"), F.col("categories"),
        F.col("versions"), F.col("update_date"),
        *[F.col(c) for c in rest],
    )
    best = meta.groupBy("id").agg(F.min(key).alias("r"))
    cols = [F.col("id")] + [F.col("r").getField(c).alias(c) for c in present]
    out = best.select(*cols)
    return out.withColumn("n_versions", F.coalesce(F.size("versions"), F.lit(0)).cast("int"))


def current_papers_table(meta: DataFrame) -> DataFrame:
    """``current_papers`` with the published columns only."""
    return current_papers(meta, CORE_FIELDS).select(
        "id", "title", "authors", "submitter", "categories", "abstract", "update_date", "n_versions")


def with_latest_version(papers: DataFrame) -> DataFrame:
    """Add ``created`` (last version's text), its ``year`` and its calendar ``date``."""
    created = dates.latest_created(F.col("versions"))
    return (papers.withColumn("created", created)
            .withColumn("year", dates.year_of(F.col("created")))
            .withColumn("date", dates.date_of(F.col("created"))))


def select_corpus(current: DataFrame, codes=LEARNING_CODES, after: int = AFTER_YEAR) -> DataFrame:
    """The working corpus: recent papers in the chosen categories, flattened.

    A paper is kept when its categories text contains any code as a
    case-sensitive substring and the year of its last version is above
    ``after``.  Newlines become spaces; the abstract is also trimmed.
    """
    kept = with_latest_version(current.filter(text.contains_any(F.col("categories"), codes)))
    kept = kept.filter(F.col("year") > after)
    return kept.select(
        "id",
        text.newlines_to_spaces(F.col("title")).alias("title"),
        text.newlines_to_spaces(F.col("authors")).alias("authors"),
        "submitter",
        text.newlines_to_spaces(F.col("categories")).alias("category"),
        text.trim_ws(text.newlines_to_spaces(F.col("abstract"))).alias("abstract"),
        F.col("created").alias("version"),
        F.col("year").cast("int").alias("year"),
    )


def corpus_counts(meta: DataFrame, codes=LEARNING_CODES, after: int = AFTER_YEAR) -> DataFrame:
    """Dump rows in total, distinct ids, rows in the categories and rows also past the year."""
    in_cat = text.contains_any(F.col("categories"), codes)
    year = dates.year_of(dates.latest_created(F.col("versions")))
    return meta.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(in_cat).alias("in_categories"),
        F.count_if(in_cat & (F.coalesce(year > after, F.lit(False)))).alias("after_year"),
    )


def papers_per_year(current: DataFrame, codes=LEARNING_CODES) -> DataFrame:
    """Papers in the categories per year of their last version (null year kept)."""
    kept = with_latest_version(current.filter(text.contains_any(F.col("categories"), codes)))
    return (kept.groupBy(F.col("year").cast("int").alias("submission_year"))
            .agg(F.count(F.lit(1)).alias("num_submissions")))


def category_trends(corpus: DataFrame) -> DataFrame:
    """Papers per category code and year, and their share of that year's papers."""
    codes = F.array_distinct(text.split_codes_ws(F.col("category")))
    per_code = (corpus.select("year", F.explode(codes).alias("category")).groupBy("category", "year")
                .agg(F.count(F.lit(1)).alias("papers")))
    per_year = corpus.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    return per_code.join(per_year, "year").select("category", "year", "papers",
                                                  (F.col("papers") / F.col("total")).alias("share"))


def submitter_activity(current: DataFrame) -> DataFrame:
    """Papers per named submitter, and the first and last year of any of their versions."""
    years = F.transform("versions", lambda version: dates.year_of(version["created"]))
    return (current.where(F.col("submitter") != "").select("submitter", years.alias("years")).groupBy("submitter")
            .agg(F.count(F.lit(1)).alias("papers"), F.min(F.array_min("years")).alias("first_year"),
                 F.max(F.array_max("years")).alias("last_year")))


def latest_version_dates(current: DataFrame) -> DataFrame:
    out = with_latest_version(current)
    return out.select("id", "created", F.col("year").cast("int").alias("year"), "date",
                      F.coalesce(F.size("versions"), F.lit(0)).cast("int").alias("n_versions"))


def clean_abstracts(current: DataFrame) -> DataFrame:
    return current.select("id", text.clean_text(F.col("abstract")).alias("clean"))


def split_authors(current: DataFrame) -> DataFrame:
    """One row per author name, with its 1-based position in the list."""
    names = text.split_author_names(F.col("authors"))
    return (current.select("id", F.posexplode(names).alias("pos", "name"))
            .select("id", (F.col("pos") + 1).cast("int").alias("position"), "name"))


def expand_categories(taxonomy: DataFrame, prefixes=LEARNING_CODES) -> DataFrame:
    """Taxonomy codes starting with any prefix (case-sensitive, untrimmed)."""
    cond = None
    for p in prefixes:
        c = F.col("code").startswith(p)
        cond = c if cond is None else (cond | c)
    return taxonomy.filter(cond).select("code", "name").dropDuplicates(["code"])


def filter_categories_exact(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Papers carrying a chosen code as a whole code, with the matching codes.

    The paper's codes are exploded and matched against the (broadcast, size
    checked) code table; the matches regroup per paper id.
    """
    chosen = bounded_broadcast(codes.select(F.col("code").alias("__code")).distinct())
    exploded = current.select("id", "categories",
                              F.explode(text.split_codes_ws(F.col("categories"))).alias("__c"))
    matched = exploded.join(chosen, F.col("__c") == F.col("__code"), "inner")
    return (matched.groupBy("id")
            .agg(F.first("categories").alias("categories"),
                 F.array_sort(F.collect_set("__c")).alias("matched")))


def trial_corpus(corpus: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` papers by id (code-point order), with their 1-based rank.

    The limit is the feature: a small fixed trial corpus.  Ranking happens on
    the ``n`` rows left after a top-n sort.
    """
    first = corpus.select("id", "title", "abstract").orderBy("id").limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy("id")).cast("int"))


def lookup_papers(papers: DataFrame, ids: DataFrame | None = None, n: int | None = None) -> DataFrame:
    """Papers by id (a semi join with an id table), or the first ``n`` by id."""
    if ids is not None:
        return papers.join(ids.select("id").distinct(), "id", "left_semi")
    if n is not None:
        return papers.orderBy("id").limit(n)
    return papers
