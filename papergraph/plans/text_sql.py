"""Expected-result SQL (DuckDB dialect) for topic-corpus preparation.

The statements restate each step with windows over exploded tokens: noun
phrases as runs of tags, collocation scores from counts, greedy pair merging
as alternating positions within runs of matching pairs.
"""

from papergraph.plans.corpus_sql import CORPUS_CTE

STOP_CTE = """
stop AS (SELECT list(word) AS sw FROM stop_words WHERE list = 'long')"""


def _word_tokens(src: str, out: str, drop_stop: bool) -> str:
    """(id, tokens) of letter runs of 2-15 characters from ``src``(id, abstract)."""
    cond = "length(t) BETWEEN 2 AND 15" + (" AND NOT list_contains(sw, t)" if drop_stop else "")
    return f"""
{out} AS (
  SELECT id, list_filter(regexp_extract_all(strip_accents(lower(coalesce(abstract, ''))), '\\p{{L}}+'),
                         lambda t: {cond}) AS tokens
  FROM {src}, stop
)"""


def _learn(src: str, out: str, min_count: int = 5, threshold: float = 100.0) -> str:
    """Collocation table ``out``(left, right, n, score) learned on ``src``(id, tokens)."""
    return f"""
{out}_pos AS (
  SELECT id, t, i, lead(t) OVER (PARTITION BY id ORDER BY i) AS nxt
  FROM {src}, unnest(tokens) WITH ORDINALITY AS u(t, i)
),
{out}_uni AS (SELECT t, count(*) AS na FROM {out}_pos GROUP BY t),
{out}_bi AS (SELECT t AS a, nxt AS b, count(*) AS n FROM {out}_pos WHERE nxt IS NOT NULL GROUP BY 1, 2),
{out}_v AS (SELECT (SELECT count(*) FROM {out}_uni) + (SELECT count(*) FROM {out}_bi) AS v),
{out} AS (
  SELECT bi.a AS "left", bi.b AS "right", bi.n, (bi.n - {min_count}) * v.v / (ua.na * ub.na) AS score
  FROM {out}_bi bi JOIN {out}_uni ua ON ua.t = bi.a JOIN {out}_uni ub ON ub.t = bi.b, {out}_v v
  WHERE (bi.n - {min_count}) * v.v / (ua.na * ub.na) > {threshold}
)"""


def _merge(src: str, pairs: str, out: str) -> str:
    """Greedy left-to-right merge of ``src``(id, tokens) with the pair table ``pairs``."""
    return f"""
{out}_pos AS (
  SELECT id, t, i, lead(t) OVER (PARTITION BY id ORDER BY i) AS nxt
  FROM {src}, unnest(tokens) WITH ORDINALITY AS u(t, i)
),
{out}_m AS (
  SELECT p.*, (q."left" IS NOT NULL) AS m FROM {out}_pos p
  LEFT JOIN {pairs} q ON q."left" = p.t AND q."right" = p.nxt
),
{out}_r AS (
  SELECT *, CASE WHEN m AND NOT coalesce(lag(m) OVER (PARTITION BY id ORDER BY i), false) THEN i END AS rs
  FROM {out}_m
),
{out}_t AS (
  SELECT *, m AND (i - max(rs) OVER (PARTITION BY id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) % 2 = 0
         AS take
  FROM {out}_r
),
{out}_e AS (
  SELECT id, i, CASE WHEN take THEN t || '_' || nxt ELSE t END AS w,
         coalesce(lag(take) OVER (PARTITION BY id ORDER BY i), false) AS consumed
  FROM {out}_t
),
{out} AS (
  SELECT s.id, coalesce(list(e.w ORDER BY e.i) FILTER (WHERE e.w IS NOT NULL AND NOT e.consumed),
                        CAST([] AS VARCHAR[])) AS tokens
  FROM {src} s LEFT JOIN {out}_e e USING (id) GROUP BY s.id
)"""


NOUN_PHRASES_CTE = """
tags AS (
  SELECT form,
         CASE WHEN bool_or(pos = 'NOUN') THEN 'N' WHEN bool_or(pos = 'ADJ') THEN 'A'
              WHEN bool_or(pos = 'DET') THEN 'D' ELSE 'O' END AS tag
  FROM lexicon GROUP BY form
),
np_tok AS (
  SELECT c.id, w, i,
         CASE WHEN NOT regexp_full_match(w, '[\\p{L}\\p{Nd}''-]+') THEN 'P' ELSE coalesce(tags.tag, 'N') END AS tag
  FROM corpus c, unnest(regexp_extract_all(lower(coalesce(c.abstract, '')),
                                           '[\\p{L}\\p{Nd}''-]+|[^\\s\\p{L}\\p{Nd}''-]')) WITH ORDINALITY AS u(w, i)
  LEFT JOIN tags ON tags.form = w
),
np_next AS (
  SELECT *,
    first_value(CASE WHEN tag <> 'A' THEN tag END IGNORE NULLS) OVER (
      PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nonA_here,
    first_value(CASE WHEN tag <> 'A' THEN tag END IGNORE NULLS) OVER (
      PARTITION BY id ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nonA_after,
    lag(tag) OVER (PARTITION BY id ORDER BY i) AS prev
  FROM np_tok
),
np_in AS (
  SELECT *, CASE WHEN tag = 'N' THEN true
                 WHEN tag = 'A' THEN coalesce(nonA_here = 'N', false)
                 WHEN tag = 'D' THEN coalesce(nonA_after = 'N', false)
                 ELSE false END AS inp
  FROM np_next
),
np_start AS (
  SELECT *, inp AND (tag = 'D' OR (tag = 'A' AND coalesce(prev, '') NOT IN ('A', 'D'))
                     OR (tag = 'N' AND coalesce(prev, '') NOT IN ('A', 'D', 'N'))) AS st
  FROM np_in
),
np_grp AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY i
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM np_start WHERE inp
),
np_phr AS (SELECT id, g, string_agg(w, ' ' ORDER BY i) AS phrase FROM np_grp GROUP BY id, g),
nps AS (
  SELECT c.id, coalesce(list(p.phrase ORDER BY p.g) FILTER (WHERE p.phrase IS NOT NULL),
                        CAST([] AS VARCHAR[])) AS phrases
  FROM corpus c LEFT JOIN np_phr p USING (id) GROUP BY c.id
)"""

LEMMA_CTE_TEMPLATE = """
lemma_tab AS (
  SELECT l.form, min(CASE WHEN l.rk = r.rk THEN l.lemma END) AS lemma
  FROM (SELECT form, lemma, CASE pos WHEN 'NOUN' THEN 0 WHEN 'ADJ' THEN 1 WHEN 'VERB' THEN 2
                                     WHEN 'ADV' THEN 3 END AS rk FROM lexicon) l
  JOIN (SELECT form, min(CASE pos WHEN 'NOUN' THEN 0 WHEN 'ADJ' THEN 1 WHEN 'VERB' THEN 2
                                  WHEN 'ADV' THEN 3 END) AS rk FROM lexicon GROUP BY form) r USING (form)
  GROUP BY l.form
),
lem_e AS (
  SELECT s.id, i, CASE WHEN lt.form IS NULL THEN t ELSE lt.lemma END AS l
  FROM {src} s, unnest(s.tokens) WITH ORDINALITY AS u(t, i) LEFT JOIN lemma_tab lt ON lt.form = t
),
lemmas AS (
  SELECT s.id, coalesce(list(e.l ORDER BY e.i) FILTER (WHERE e.l IS NOT NULL), CAST([] AS VARCHAR[])) AS lemmas
  FROM {src} s LEFT JOIN lem_e e USING (id) GROUP BY s.id
),
counts AS (SELECT id, l AS term, count(*) AS n FROM lemmas, unnest(lemmas) AS u(l) GROUP BY 1, 2),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY sum(n) DESC, term) - 1 AS INTEGER) AS term_id,
         sum(n) AS n, count(*) AS df
  FROM counts GROUP BY term
),
bow AS (SELECT c.id, v.term_id, c.term, c.n FROM counts c JOIN vocab v USING (term))"""


def _pipeline(text_src: str) -> str:
    """Tokens, both collocation passes, stop words, merges and lemmas over ``text_src``(id, abstract)."""
    return ",".join([
        STOP_CTE,
        _word_tokens(text_src, "base", drop_stop=False),
        _learn("base", "pairs1"),
        _merge("base", "pairs1", "base_m1"),
        _learn("base_m1", "pairs2"),
        _word_tokens(text_src, "clean_toks", drop_stop=True),
        _merge("clean_toks", "pairs1", "ph1"),
        _merge("ph1", "pairs2", "phrase_toks"),
        LEMMA_CTE_TEMPLATE.format(src="phrase_toks"),
    ])


ABSTRACT_PIPELINE = "WITH " + CORPUS_CTE + "," + _pipeline("corpus")

NOUN_PIPELINE = ("WITH " + CORPUS_CTE + "," + NOUN_PHRASES_CTE +
                 ",\nnp_text AS (SELECT id, array_to_string(phrases, ' ') AS abstract FROM nps)," +
                 _pipeline("np_text"))

WORD_TOKENS = "WITH " + CORPUS_CTE + "," + STOP_CTE + "," + _word_tokens("corpus", "wt", True) + \
    "\nSELECT id, tokens FROM wt"

NOUN_PHRASES = "WITH " + CORPUS_CTE + "," + NOUN_PHRASES_CTE + "\nSELECT id, phrases FROM nps"

LEARN_PHRASES = "WITH " + CORPUS_CTE + "," + STOP_CTE + "," + _word_tokens("corpus", "base", False) + "," + \
    _learn("base", "pairs1") + "\nSELECT \"left\", \"right\", n, score FROM pairs1"

PHRASE_TOKENS = ABSTRACT_PIPELINE + "\nSELECT id, tokens FROM phrase_toks"

LEMMATIZE_TOKENS = ABSTRACT_PIPELINE + "\nSELECT id, lemmas FROM lemmas"

BUILD_VOCABULARY = ABSTRACT_PIPELINE + "\nSELECT term, term_id, n, df FROM vocab"

BAG_OF_WORDS = ABSTRACT_PIPELINE + "\nSELECT id, term_id, term, n FROM bow"

PREPARE_TOPIC_CORPUS = NOUN_PIPELINE + "\nSELECT id, term_id, term, n FROM bow"
