"""Expected-result SQL (DuckDB dialect) for paper records, the graph and its queries."""

from papergraph.plans.citations_sql import LINKS_CTE
from papergraph.plans.similarity_sql import NEIGHBOURS_BODY
from papergraph.plans.topics_sql import DOMINANT_CTE

# Records: corpus papers with a dominant topic, author and category lists,
# version date and both link lists.
RECORDS_CTE = LINKS_CTE + ", " + DOMINANT_CTE + "," + NEIGHBOURS_BODY + """,
cb AS (SELECT Source AS id, list_sort(list(DISTINCT Target)) AS cited_by FROM links GROUP BY 1),
st AS (SELECT Source AS id, list_sort(list(DISTINCT Target)) AS similar_to FROM sim_edges GROUP BY 1),
records AS (
  SELECT c.id, c.title,
         list_filter(list_transform(string_split(
             regexp_replace(regexp_replace(' ' || replace(c.authors, '\\', '') || ' ',
                 '(\\s)and(\\s)', '\\1,\\2', 'g'), '(\\s)and(\\s)', '\\1,\\2', 'g'), ','),
             lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> '') AS authors,
         c.submitter,
         list_filter(string_split(c.category, ' '), lambda p: p <> '') AS category,
         CAST(try_strptime(trim(substring(c.version, 6, 11)), '%d %b %Y') AS DATE) AS date,
         c.year, dom.Dominant_Topic, cb.cited_by, st.similar_to
  FROM corpus c JOIN dom USING (id) LEFT JOIN cb USING (id) LEFT JOIN st USING (id)
)"""

GRAPH_CTE = RECORDS_CTE + """,
stubs AS (
  SELECT DISTINCT m AS key FROM (
    SELECT unnest(coalesce(similar_to, []) || coalesce(cited_by, [])) AS m FROM records)
  WHERE m IS NOT NULL AND m <> '' AND m NOT IN (SELECT id FROM records)
),
vertices AS (
  SELECT 'Paper' AS label, id AS key, title, date FROM records
  UNION ALL SELECT 'Paper', key, NULL, NULL FROM stubs
  UNION ALL SELECT DISTINCT 'Topic', CAST(Dominant_Topic AS VARCHAR), NULL, NULL FROM records
  UNION ALL SELECT DISTINCT 'Submitter', submitter, NULL, NULL FROM records WHERE submitter <> ''
  UNION ALL SELECT DISTINCT 'Author', a, NULL, NULL FROM (SELECT unnest(authors) AS a FROM records)
  UNION ALL SELECT DISTINCT 'Category', c, NULL, NULL FROM (SELECT unnest(category) AS c FROM records)
),
edges AS (
  SELECT DISTINCT * FROM (
    SELECT 'PART_OF' AS type, id AS src, CAST(Dominant_Topic AS VARCHAR) AS dst FROM records
    UNION ALL SELECT 'SUBMITTED_BY', id, submitter FROM records WHERE submitter <> ''
    UNION ALL SELECT 'WROTE', unnest(authors), id FROM records
    UNION ALL SELECT 'BELONGS_TO', id, unnest(category) FROM records
    UNION ALL SELECT 'SIMILAR_TO', least(id, m), greatest(id, m) FROM (SELECT id, unnest(similar_to) AS m FROM records)
    UNION ALL SELECT 'CITED_BY', id, unnest(cited_by) FROM records)
),
sim AS (
  SELECT src, dst FROM edges WHERE type = 'SIMILAR_TO'
  UNION SELECT dst, src FROM edges WHERE type = 'SIMILAR_TO'
),
cit AS (
  SELECT src AS p, dst AS x FROM edges WHERE type = 'CITED_BY'
  UNION SELECT dst, src FROM edges WHERE type = 'CITED_BY'
),
papers AS (SELECT key AS pid, title, date FROM vertices WHERE label = 'Paper')"""

PAPER_RECORDS_JOB = "WITH " + RECORDS_CTE + "\nSELECT * FROM records"

ADJACENCY_LISTS = "WITH " + RECORDS_CTE + """
SELECT id, 'cited_by' AS kind, cited_by AS members FROM cb
UNION ALL SELECT id, 'similar_to', similar_to FROM st"""

NULL_COUNTS = "WITH " + RECORDS_CTE + """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM records
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM records
UNION ALL SELECT 'authors', count(*) FILTER (WHERE authors IS NULL) FROM records
UNION ALL SELECT 'submitter', count(*) FILTER (WHERE submitter IS NULL) FROM records
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM records
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM records
UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM records
UNION ALL SELECT 'Dominant_Topic', count(*) FILTER (WHERE Dominant_Topic IS NULL) FROM records
UNION ALL SELECT 'cited_by', count(*) FILTER (WHERE cited_by IS NULL) FROM records
UNION ALL SELECT 'similar_to', count(*) FILTER (WHERE similar_to IS NULL) FROM records"""

LINK_COVERAGE = "WITH " + RECORDS_CTE + """
SELECT (SELECT count(*) FROM corpus) AS papers,
       (SELECT count(*) FROM corpus WHERE id NOT IN (SELECT id FROM cb)) AS without_citations,
       (SELECT count(*) FROM corpus WHERE id NOT IN (SELECT id FROM st)) AS without_similar,
       (SELECT count(*) FROM links) AS citation_edges,
       (SELECT count(DISTINCT x) FROM (SELECT Source AS x FROM links UNION ALL SELECT Target FROM links)) AS citation_nodes,
       (SELECT count(*) FROM sim_edges) AS similar_edges,
       (SELECT count(DISTINCT x) FROM (SELECT Source AS x FROM sim_edges UNION ALL SELECT Target FROM sim_edges)) AS similar_nodes"""

GRAPH_VERTICES = "WITH " + GRAPH_CTE + "\nSELECT label, key, title, date FROM vertices"

GRAPH_EDGES = "WITH " + GRAPH_CTE + "\nSELECT type, src, dst FROM edges"

GRAPH_LOAD_JOB = GRAPH_VERTICES

CATEGORY_PATHS = "WITH " + GRAPH_CTE + """
SELECT e.src AS paper_id, p.title, e.dst AS category
FROM (SELECT * FROM edges WHERE type = 'BELONGS_TO' ORDER BY src, dst LIMIT 100) e
LEFT JOIN papers p ON p.pid = e.src"""

TOPIC_PATHS = "WITH " + GRAPH_CTE + """
SELECT e.src AS paper_id, p.title, e.dst AS topic
FROM (SELECT * FROM edges WHERE type = 'PART_OF' ORDER BY src, dst LIMIT 200) e
LEFT JOIN papers p ON p.pid = e.src"""

TOP_SUBMITTERS = "WITH " + GRAPH_CTE + """
SELECT dst AS name, list_sort(list(src)) AS Paper_id, count(*) AS num
FROM edges WHERE type = 'SUBMITTED_BY' GROUP BY dst
ORDER BY num DESC, name LIMIT 10"""

SIMILAR_BY_KEYWORD = "WITH " + GRAPH_CTE + """
SELECT s.pid AS seed_id, s.title AS seed_title, sim.dst AS similar_id, p2.title AS similar_title, e.dst AS category
FROM papers s JOIN sim ON sim.src = s.pid
JOIN edges e ON e.type = 'BELONGS_TO' AND e.src = sim.dst
LEFT JOIN papers p2 ON p2.pid = sim.dst
WHERE contains(s.title, 'Object Detection')
ORDER BY seed_id, similar_id, category LIMIT 70"""

RECENT_SIMILAR_PATHS = "WITH " + GRAPH_CTE + """
SELECT DISTINCT w.src AS author, s.pid AS seed_id, sim.dst AS similar_id, p2.date AS similar_date,
       e.dst AS category, t.dst AS topic
FROM papers s JOIN sim ON sim.src = s.pid
JOIN papers p2 ON p2.pid = sim.dst
JOIN edges w ON w.type = 'WROTE' AND w.dst = s.pid
JOIN edges e ON e.type = 'BELONGS_TO' AND e.src = sim.dst
JOIN edges t ON t.type = 'PART_OF' AND t.src = s.pid
WHERE contains(s.title, 'Object Detection') AND p2.date > DATE '2019-01-01'"""

RECOMMEND_PAPERS = "WITH " + GRAPH_CTE + """,
m AS (
  SELECT DISTINCT s.pid AS seed, sim.dst AS p2, p2.title, p2.date, CAST(t.dst AS INTEGER) AS topic
  FROM papers s JOIN sim ON sim.src = s.pid
  JOIN papers p2 ON p2.pid = sim.dst
  JOIN edges t ON t.type = 'PART_OF' AND t.src = sim.dst
  WHERE contains(s.title, 'Object Detection') AND p2.date > DATE '2019-01-01'
    AND s.pid IN (SELECT dst FROM edges WHERE type = 'WROTE')
    AND sim.dst IN (SELECT src FROM edges WHERE type = 'BELONGS_TO')
    AND sim.dst IN (SELECT p FROM cit)
)
SELECT m.title AS Similar_Papers,
       (SELECT list_sort(list(DISTINCT w.src)) FROM m m2 JOIN edges w ON w.type = 'WROTE' AND w.dst = m2.seed
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic) AS Authors,
       (SELECT count(DISTINCT c.x) FROM m m2 JOIN cit c ON c.p = m2.p2
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic) AS cited_by,
       m.date AS Published_Date, m.topic AS Topic,
       (SELECT list_sort(list(DISTINCT e.dst)) FROM m m2 JOIN edges e ON e.type = 'BELONGS_TO' AND e.src = m2.p2
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic) AS Category
FROM (SELECT DISTINCT title, date, topic FROM m) m"""

RECOMMEND_PAPERS_OPEN = "WITH " + GRAPH_CTE + """,
m AS (
  SELECT DISTINCT s.pid AS seed, sim.dst AS p2, p2.title, p2.date, CAST(t.dst AS INTEGER) AS topic
  FROM papers s JOIN sim ON sim.src = s.pid
  JOIN papers p2 ON p2.pid = sim.dst
  JOIN edges t ON t.type = 'PART_OF' AND t.src = sim.dst
  WHERE contains(s.title, 'Object Detection') AND p2.date > DATE '2019-01-01'
    AND sim.dst IN (SELECT src FROM edges WHERE type = 'BELONGS_TO')
)
SELECT m.title AS Similar_Papers,
       coalesce((SELECT list_sort(list(DISTINCT w.src)) FROM m m2 JOIN edges w ON w.type = 'WROTE' AND w.dst = m2.p2
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic), []) AS Authors,
       (SELECT count(DISTINCT c.x) FROM m m2 JOIN cit c ON c.p = m2.p2
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic) AS cited_by,
       m.date AS Published_Date, m.topic AS Topic,
       (SELECT list_sort(list(DISTINCT e.dst)) FROM m m2 JOIN edges e ON e.type = 'BELONGS_TO' AND e.src = m2.p2
        WHERE m2.title = m.title AND m2.date = m.date AND m2.topic = m.topic) AS Category
FROM (SELECT DISTINCT title, date, topic FROM m) m"""

SIMILAR_IN_TOPIC = "WITH " + GRAPH_CTE + """
SELECT DISTINCT s.pid AS seed_id, sim.dst AS paper_id, p2.title, ts.dst AS topic
FROM papers s JOIN sim ON sim.src = s.pid
JOIN edges ts ON ts.type = 'PART_OF' AND ts.src = s.pid
JOIN edges tp ON tp.type = 'PART_OF' AND tp.src = sim.dst AND tp.dst = ts.dst
LEFT JOIN papers p2 ON p2.pid = sim.dst
WHERE s.title = 'Gated Sparse Graphs for Efficient Deep Learning'"""
