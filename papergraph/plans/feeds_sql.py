"""Expected-result SQL (DuckDB dialect) for the feed and crawl-state jobs (whole-table results)."""

from papergraph.plans.citations_sql import CLASSES_CTE
from papergraph.plans.corpus_sql import CORPUS_CTE, CURRENT_CTE
from papergraph.plans.similarity_sql import NEIGHBOURS_BODY

# Feed lines with validity; resent copies are valid lines equal to an earlier line.
LINES_CTE = """
lines AS (
  SELECT feed_id, received_at, line,
    CASE WHEN coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'
          AND json_type(line, '$.id') = 'VARCHAR' AND json_extract_string(line, '$.id') <> ''
          AND regexp_full_match(coalesce(json_extract_string(line, '$.update_date'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(json_extract_string(line, '$.update_date'), '%Y-%m-%d') IS NOT NULL
         THEN true ELSE false END AS valid
  FROM meta_feed
),
vlines AS (
  SELECT *, json_extract_string(line, '$.id') AS id,
         CAST(json_extract_string(line, '$.update_date') AS DATE) AS update_date,
         feed_id > min(feed_id) OVER (PARTITION BY line) AS resent
  FROM lines WHERE valid
)"""

META_FEED_INGEST = "WITH " + CURRENT_CTE + "," + LINES_CTE + """,
candidates AS (
  SELECT id, title, update_date, CAST(len(versions) AS INTEGER) AS n_versions, 'dump' AS source,
         CAST(NULL AS BIGINT) AS feed_id, 0 AS rank_src, CAST(NULL AS TIMESTAMPTZ) AS received_at
  FROM cur
  UNION ALL
  SELECT id, json_extract_string(line, '$.title'), update_date,
         CAST(coalesce(json_array_length(line, '$.versions'), 0) AS INTEGER), 'feed', feed_id, 1, received_at
  FROM vlines WHERE NOT resent
)
SELECT id, title, update_date, n_versions, source, feed_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_date DESC, rank_src DESC,
                                received_at DESC NULLS LAST, feed_id DESC NULLS LAST) AS rn
  FROM candidates) WHERE rn = 1"""

FEED_ARRIVALS_BY_DAY = "WITH " + LINES_CTE + """,
marked AS (
  SELECT l.feed_id, CAST(l.received_at AS DATE) AS day, l.valid, coalesce(v.resent, false) AS resent, v.id
  FROM lines l LEFT JOIN vlines v USING (feed_id)
),
firsts AS (
  SELECT id, min(day) AS day FROM marked
  WHERE valid AND id NOT IN (SELECT id FROM paper_meta) GROUP BY id
)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS bad,
       count(*) FILTER (WHERE resent) AS resent,
       coalesce(any_value(n.new_papers), 0) AS new_papers
FROM marked LEFT JOIN (SELECT day, count(*) AS new_papers FROM firsts GROUP BY day) n USING (day)
GROUP BY day"""

CITATION_FETCH_STATE = "WITH " + CORPUS_CTE + ", " + CLASSES_CTE + """,
nb AS (
  SELECT paper_id, unnest(from_json(json_extract(body, '$.references'), '[{"archiveId": "VARCHAR"}]')).archiveId AS n
  FROM classed WHERE class = 'ok'
  UNION ALL
  SELECT paper_id, unnest(from_json(json_extract(body, '$.citations'), '[{"archiveId": "VARCHAR"}]')).archiveId
  FROM classed WHERE class = 'ok' AND json_type(body, '$.citations') = 'ARRAY'
),
links AS (
  SELECT paper_id, count(DISTINCT n) AS links FROM nb
  WHERE n <> '' AND n IN (SELECT id FROM corpus) AND paper_id IN (SELECT id FROM corpus)
  GROUP BY 1
),
last AS (
  SELECT paper_id, class AS last_class, fetched_at AS last_at FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM classed) WHERE rn = 1
)
SELECT c.paper_id, count(*) AS attempts, count(*) FILTER (WHERE class = 'ok') AS n_ok,
       any_value(last.last_class) AS last_class, any_value(last.last_at) AS last_at,
       coalesce(any_value(links.links), 0) AS links,
       count(*) FILTER (WHERE class IN ('ok', 'error')) = 0 AS pending
FROM classed c LEFT JOIN last USING (paper_id) LEFT JOIN links USING (paper_id)
GROUP BY c.paper_id"""

# Corpus after the feed: the winning record per id (dump or feed, resent copies
# ignored) with the corpus rules applied; then the exact top-100 edges.
SIMILAR_PAIRS_REFRESH = "WITH " + CURRENT_CTE + "," + LINES_CTE + """,
candidates AS (
  SELECT id, title, authors, submitter, categories, abstract, update_date,
         CASE WHEN len(versions) > 0 THEN versions[len(versions)].created END AS created,
         0 AS rank_src, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS BIGINT) AS feed_id
  FROM cur
  UNION ALL
  SELECT id, json_extract_string(line, '$.title'), json_extract_string(line, '$.authors'),
         json_extract_string(line, '$.submitter'), json_extract_string(line, '$.categories'),
         json_extract_string(line, '$.abstract'), update_date,
         json_extract_string(line, '$.versions[#-1].created'), 1, received_at, feed_id
  FROM vlines WHERE NOT resent
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_date DESC, rank_src DESC,
                                  received_at DESC NULLS LAST, feed_id DESC NULLS LAST) AS rn
    FROM candidates) WHERE rn = 1
),
corpus AS (
  SELECT id FROM win
  WHERE (contains(categories, 'cs.LG') OR contains(categories, 'cs.AI') OR contains(categories, 'cs.CV'))
    AND TRY_CAST(split_part(created, ' ', 4) AS INTEGER) > 2018
),""" + NEIGHBOURS_BODY + """
SELECT Source, Target, Weight FROM sim_edges"""
