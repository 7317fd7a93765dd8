"""Expected-result SQL (DuckDB dialect) for the stored topic-model tables."""

from papergraph.plans.corpus_sql import CORPUS_CTE, CURRENT_CTE

# Top ten terms per topic joined in rank order.
KEYWORDS_CTE = """
kw AS (
  SELECT topic, string_agg(term, ', ' ORDER BY rn) AS keywords FROM (
    SELECT topic, term, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rn
    FROM topic_words) WHERE rn <= 10 GROUP BY topic
)"""

# Dominant topic per paper from the cleaned shares.
DOMINANT_CTE = KEYWORDS_CTE + """,
clean AS (SELECT paper_id, topic, max(share) AS share FROM topic_shares GROUP BY 1, 2),
best AS (
  SELECT paper_id, topic, share, max(share) OVER (PARTITION BY paper_id) AS mx,
         row_number() OVER (PARTITION BY paper_id ORDER BY share DESC, topic) AS rn
  FROM clean
),
dom AS (
  SELECT paper_id AS id, CAST(topic AS INTEGER) AS Dominant_Topic,
         CAST(round_even(CAST(CAST(share AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS Topic_Perc_Contrib,
         kw.keywords AS Keywords
  FROM best LEFT JOIN kw USING (topic) WHERE rn = 1 AND mx > 0
)"""

TOPIC_TOP_TERMS = """
SELECT topic, CAST(rn AS INTEGER) AS rank, term, weight / total AS prob FROM (
  SELECT topic, term, weight, sum(weight) OVER (PARTITION BY topic) AS total,
         row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rn
  FROM topic_words) WHERE rn <= 20"""

TOPIC_KEYWORDS = "WITH " + KEYWORDS_CTE + "\nSELECT topic, keywords FROM kw"

DOMINANT_TOPICS = "WITH " + DOMINANT_CTE + "\nSELECT * FROM dom"

TOPIC_SIZES = "WITH " + DOMINANT_CTE + """
SELECT Dominant_Topic, count(*) AS num_papers, count(*) / sum(count(*)) OVER () AS share
FROM dom GROUP BY 1"""

REPRESENTATIVE_PAPERS = "WITH " + DOMINANT_CTE + ", " + CURRENT_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Dominant_Topic ORDER BY Topic_Perc_Contrib DESC, id) AS rn
  FROM dom
)
SELECT Dominant_Topic AS Topic_Num, ranked.id, Topic_Perc_Contrib, Keywords, cur.title, cur.abstract
FROM ranked LEFT JOIN cur USING (id) WHERE rn = 1"""

PAPER_TOPICS = "WITH " + DOMINANT_CTE + ", " + CORPUS_CTE + """
SELECT corpus.id, dom.Dominant_Topic, corpus.title FROM corpus JOIN dom USING (id)"""

TOPIC_TERM_RELEVANCE = """
WITH pos AS (SELECT * FROM topic_words WHERE weight > 0),
s AS (
  SELECT topic, term, weight / sum(weight) OVER (PARTITION BY topic) AS phi,
         sum(weight) OVER (PARTITION BY term) / sum(weight) OVER () AS p
  FROM pos
),
r AS (
  SELECT topic, term, 0.6 * ln(phi) + 0.4 * ln(phi / p) AS relevance, phi FROM s
)
SELECT topic, CAST(rn AS INTEGER) AS rank, term, relevance, phi FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY relevance DESC, term) AS rn FROM r)
WHERE rn <= 30"""

TOPIC_DISTANCES = """
WITH phi AS (
  SELECT topic, term, weight / sum(weight) OVER (PARTITION BY topic) AS p FROM topic_words
),
topics AS (SELECT DISTINCT topic FROM phi),
pairs AS (SELECT a.topic AS ta, b.topic AS tb FROM topics a JOIN topics b ON a.topic < b.topic),
shared AS (
  SELECT x.topic AS ta, y.topic AS tb,
         sum(CASE WHEN x.p > 0 AND y.p > 0
                  THEN x.p * ln(x.p / (x.p + y.p)) + y.p * ln(y.p / (x.p + y.p)) ELSE 0 END) AS g
  FROM phi x JOIN phi y ON x.term = y.term AND x.topic < y.topic
  GROUP BY 1, 2
)
SELECT CAST(ta AS INTEGER) AS topic_a, CAST(tb AS INTEGER) AS topic_b,
       ln(2) + 0.5 * coalesce(g, 0) AS jsd
FROM pairs LEFT JOIN shared USING (ta, tb)"""

TOPIC_PREVALENCE = """
WITH clean AS (SELECT paper_id, topic, max(share) AS share FROM topic_shares GROUP BY 1, 2),
norm AS (SELECT *, sum(share) OVER (PARTITION BY paper_id) AS s FROM clean),
kept AS (SELECT * FROM norm WHERE s > 0),
n AS (SELECT count(DISTINCT paper_id) AS n FROM kept)
SELECT CAST(topic AS INTEGER) AS topic, count(*) AS papers, sum(share / s) / any_value(n.n) AS prevalence
FROM kept, n WHERE share > 0 GROUP BY topic"""

TOPIC_TRENDS = "WITH " + DOMINANT_CTE + ", " + CORPUS_CTE + """
SELECT corpus.year, dom.Dominant_Topic, count(*) AS papers,
       count(*) / sum(count(*)) OVER (PARTITION BY corpus.year) AS share
FROM corpus JOIN dom USING (id) GROUP BY 1, 2"""
