"""Expected-result SQL (DuckDB dialect) for the similarity jobs, by brute force."""

from papergraph.plans.corpus_sql import CORPUS_CTE

# Cleaned abstract tokens with the long stop list removed.
TOKENS_CTE = CORPUS_CTE + """,
cleaned AS (
  SELECT id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(abstract), '^rt ', ''),
           'https?://\\S*', '', 'g'), '[^a-zA-Z0-9\\s]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS clean
  FROM corpus
),
toks AS (
  SELECT id, t AS term FROM cleaned, unnest(regexp_split_to_array(clean, '\\s+')) u(t)
  WHERE t <> '' AND t NOT IN (SELECT word FROM stop_words WHERE list = 'long')
),
tf AS (SELECT id, term, count(*) AS tf FROM toks GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM corpus),
idf AS (SELECT term, ln((any_value(n.n) + 1.0) / (count(*) + 1.0)) AS idf FROM tf, n GROUP BY term),
raw AS (SELECT tf.id, tf.term, idf.idf, tf.tf * idf.idf AS raw FROM tf JOIN idf USING (term)),
w AS (
  SELECT id, term, idf,
         CASE WHEN sqrt(sum(raw * raw) OVER (PARTITION BY id)) > 0
              THEN raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) ELSE 0 END AS weight
  FROM raw
)"""

# Valid corpus vectors and each paper's 100 nearest neighbours (needs corpus).
NEIGHBOURS_BODY = """
vv AS (
  SELECT paper_id AS id, CAST(any_value(embedding) AS DOUBLE[]) AS e
  FROM paper_vectors
  GROUP BY paper_id
  HAVING count(*) FILTER (WHERE embedding IS NULL) = 0 AND count(DISTINCT embedding) = 1
     AND len(any_value(embedding)) = 64
     AND list_bool_or(list_transform(any_value(embedding), lambda x: x <> 0))
),
cv AS (SELECT * FROM vv WHERE id IN (SELECT id FROM corpus)),
sims AS (
  SELECT a.id AS paper, b.id AS neighbour,
         list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS cosine
  FROM cv a JOIN cv b ON a.id <> b.id
),
nn AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY paper ORDER BY round(cosine, 6) DESC, neighbour) AS rk
    FROM sims) WHERE rk <= 100
),
sim_edges AS (
  SELECT least(paper, neighbour) AS Source, greatest(paper, neighbour) AS Target, max(cosine) AS Weight
  FROM nn GROUP BY 1, 2
)"""

NEIGHBOURS_CTE = CORPUS_CTE + "," + NEIGHBOURS_BODY

TERM_FREQUENCIES = "WITH " + TOKENS_CTE + "\nSELECT id, term, tf FROM tf"

TFIDF_VECTORS = "WITH " + TOKENS_CTE + "\nSELECT id, term, idf, weight FROM w"

LEXICAL_SIMILARITY_JOB = "WITH " + TOKENS_CTE + """
SELECT a.id AS i, b.id AS j, sum(a.weight * b.weight) AS dot
FROM w a JOIN w b ON a.term = b.term AND a.id < b.id
GROUP BY 1, 2 HAVING sum(a.weight * b.weight) > 0.5"""

SIMILARITY_CSV_EXPORT = LEXICAL_SIMILARITY_JOB

SEMANTIC_SIMILARITY_JOB = "WITH " + NEIGHBOURS_CTE + "\nSELECT Source, Target, Weight FROM sim_edges"

APPROX_NEAREST_PAPERS = "WITH " + NEIGHBOURS_CTE.replace("rk <= 100", "rk <= 10") + """
SELECT paper AS paper_id, neighbour, cosine, CAST(rk AS INTEGER) AS rank FROM nn"""
