"""Expected-result SQL (DuckDB dialect) for the citation jobs."""

from papergraph.plans.corpus_sql import CORPUS_CTE
from papergraph.plans.topics_sql import DOMINANT_CTE

# Answer classes: error key; a top-level string value 'Forbidden'; no object or
# no references key; else ok.
CLASSES_CTE = """
classed AS (
  SELECT *,
    CASE
      WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN list_contains(json_keys(body), 'error') THEN 'error'
      WHEN len(list_filter(json_keys(body),
               lambda k: json_type(body, '$."' || k || '"') = 'VARCHAR'
                    AND json_extract_string(body, '$."' || k || '"') = 'Forbidden')) > 0 THEN 'throttled'
      WHEN NOT list_contains(json_keys(body), 'references') THEN 'malformed'
      ELSE 'ok'
    END AS class
  FROM api_responses
)"""

# Neighbour ids of ok answers.
LINKS_CTE = CORPUS_CTE + ", " + CLASSES_CTE + """,
ok AS (SELECT * FROM classed WHERE class = 'ok' AND paper_id IN (SELECT id FROM corpus)),
refs AS (
  SELECT paper_id AS q, unnest(from_json(json_extract(body, '$.references'), '[{"archiveId": "VARCHAR"}]')).archiveId AS r
  FROM ok
),
cits AS (
  SELECT paper_id AS q, unnest(from_json(json_extract(body, '$.citations'), '[{"archiveId": "VARCHAR"}]')).archiveId AS c
  FROM ok WHERE json_type(body, '$.citations') = 'ARRAY'
),
links AS (
  SELECT DISTINCT q AS Source, n AS Target FROM (
    SELECT q, r AS n FROM refs UNION ALL SELECT q, c AS n FROM cits)
  WHERE n IS NOT NULL AND n <> '' AND n IN (SELECT id FROM corpus)
)"""

CLASSIFY_RESPONSES = "WITH " + CLASSES_CTE + """
SELECT fetch_id, paper_id, worker, class,
       CASE WHEN class = 'ok' THEN CAST(json_array_length(body, '$.references') AS INTEGER) END AS n_references,
       CASE WHEN class = 'ok' THEN CAST(coalesce(json_array_length(body, '$.citations'), 0) AS INTEGER) END AS n_citations
FROM classed"""

FETCH_OUTCOMES_DAILY = "WITH " + CLASSES_CTE + """
SELECT worker, CAST(fetched_at AS DATE) AS day, class, count(*) AS responses,
       count(DISTINCT paper_id) AS papers
FROM classed GROUP BY 1, 2, 3"""

CITATION_WORKLIST = "WITH " + CORPUS_CTE + ", " + CLASSES_CTE + """,
per AS (
  SELECT paper_id, count(*) AS attempts, count(*) FILTER (WHERE class IN ('ok', 'error')) AS done
  FROM classed GROUP BY 1
),
todo AS (
  SELECT c.id, coalesce(per.attempts, 0) AS attempts
  FROM (SELECT DISTINCT id FROM corpus) c LEFT JOIN per ON per.paper_id = c.id
  WHERE coalesce(per.done, 0) = 0
)
SELECT id, attempts, CAST((row_number() OVER (ORDER BY id) - 1) // 1000 AS INTEGER) AS batch FROM todo"""

CITATION_HARVEST_JOB = "WITH " + LINKS_CTE + """,
b AS (SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 1000 AS INTEGER) AS batch
      FROM (SELECT DISTINCT id FROM corpus))
SELECT Source, Target, b.batch FROM links JOIN b ON b.id = links.Source"""

CITATION_NETWORK_JOB = "WITH " + LINKS_CTE + """
SELECT DISTINCT Target AS Source, Source AS Target FROM links"""

DIRECTED_CITATION_NETWORK = "WITH " + LINKS_CTE + """
SELECT DISTINCT cited, citing FROM (
  SELECT r AS cited, q AS citing FROM refs UNION ALL SELECT q AS cited, c AS citing FROM cits)
WHERE cited IN (SELECT id FROM corpus) AND citing IN (SELECT id FROM corpus)"""

CITATION_COUNTS = "WITH " + LINKS_CTE + """
SELECT Source AS Target, count(*) AS n FROM links GROUP BY 1"""

MOST_CITED_PAPERS = "WITH " + LINKS_CTE + """,
d AS (
  SELECT DISTINCT cited, citing FROM (
    SELECT r AS cited, q AS citing FROM refs UNION ALL SELECT q AS cited, c AS citing FROM cits)
  WHERE cited IN (SELECT id FROM corpus) AND citing IN (SELECT id FROM corpus) AND cited <> citing
),
c AS (SELECT cited, count(*) AS citers FROM d GROUP BY 1),
top AS (SELECT cited, citers, row_number() OVER (ORDER BY citers DESC, cited) AS rn FROM c)
SELECT cited AS id, corpus.title, citers, CAST(rn AS INTEGER) AS rank
FROM top LEFT JOIN corpus ON corpus.id = top.cited WHERE rn <= 100"""

NETWORK_NODES = "WITH " + LINKS_CTE + ", " + DOMINANT_CTE + """
SELECT id AS Id, id AS Label, title AS Title, authors, submitter, category, version, year, Dominant_Topic
FROM corpus JOIN dom USING (id)
WHERE id IN (SELECT Source FROM links) OR id IN (SELECT Target FROM links)"""
