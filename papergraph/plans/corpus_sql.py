"""Expected-result SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names; tests compare the Spark jobs with them.
"""

# Current record per paper id, shared by the statements below.
CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY update_date DESC, len(versions) DESC, title, abstract,
                 submitter IS NULL, submitter, authors, categories) AS rn
    FROM paper_meta) WHERE rn = 1
)"""

# Working corpus: learning categories (substring), last version's year > 2018.
CORPUS_CTE = CURRENT_CTE + """,
lv AS (
  SELECT *, CASE WHEN len(versions) > 0 THEN versions[len(versions)].created END AS created
  FROM cur
),
corpus AS (
  SELECT id,
         replace(title, chr(10), ' ') AS title,
         replace(authors, chr(10), ' ') AS authors,
         submitter,
         replace(categories, chr(10), ' ') AS category,
         regexp_replace(replace(abstract, chr(10), ' '), '^\\s+|\\s+$', '', 'g') AS abstract,
         created AS version,
         TRY_CAST(split_part(created, ' ', 4) AS INTEGER) AS year
  FROM lv
  WHERE (contains(categories, 'cs.LG') OR contains(categories, 'cs.AI') OR contains(categories, 'cs.CV'))
    AND TRY_CAST(split_part(created, ' ', 4) AS INTEGER) > 2018
)"""

CURRENT_PAPERS = "WITH " + CURRENT_CTE + """
SELECT id, title, authors, submitter, categories, abstract, update_date,
       CAST(len(versions) AS INTEGER) AS n_versions
FROM cur"""

SELECT_CORPUS_JOB = "WITH " + CORPUS_CTE + "\nSELECT * FROM corpus"

CORPUS_COUNTS = """
SELECT count(*) AS records,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE contains(categories, 'cs.LG') OR contains(categories, 'cs.AI')
                        OR contains(categories, 'cs.CV')) AS in_categories,
       count(*) FILTER (WHERE (contains(categories, 'cs.LG') OR contains(categories, 'cs.AI')
                        OR contains(categories, 'cs.CV'))
                        AND TRY_CAST(split_part(versions[len(versions)].created, ' ', 4) AS INTEGER) > 2018
                        AND len(versions) > 0) AS after_year
FROM paper_meta"""

PAPERS_PER_YEAR = "WITH " + CURRENT_CTE + """
SELECT TRY_CAST(split_part(CASE WHEN len(versions) > 0 THEN versions[len(versions)].created END, ' ', 4)
                AS INTEGER) AS submission_year,
       count(*) AS num_submissions
FROM cur
WHERE contains(categories, 'cs.LG') OR contains(categories, 'cs.AI') OR contains(categories, 'cs.CV')
GROUP BY 1"""

LATEST_VERSION_DATES = "WITH " + CURRENT_CTE + """,
lv AS (SELECT id, CASE WHEN len(versions) > 0 THEN versions[len(versions)].created END AS created,
              len(versions) AS n FROM cur)
SELECT id, created, TRY_CAST(split_part(created, ' ', 4) AS INTEGER) AS year,
       TRY_CAST(try_strptime(trim(substring(created, 6, 11)), '%d %b %Y') AS DATE) AS date,
       CAST(n AS INTEGER) AS n_versions
FROM lv"""

CLEAN_ABSTRACTS = "WITH " + CURRENT_CTE + """
SELECT id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(lower(abstract), '^rt ', ''),
        'https?://\\S*', '', 'g'),
      '[^a-zA-Z0-9\\s]', '', 'g'),
    '^\\s+|\\s+$', '', 'g') AS clean
FROM cur"""

# Whole-word 'and' is turned into a comma before splitting (padding makes the
# ends white space too).
SPLIT_AUTHORS = "WITH " + CURRENT_CTE + """,
marked AS (
  SELECT id, regexp_replace(regexp_replace(' ' || replace(authors, '\\', '') || ' ',
                                           '(\\s)and(\\s)', '\\1,\\2', 'g'),
                            '(\\s)and(\\s)', '\\1,\\2', 'g') AS t
  FROM cur
),
pieces AS (
  SELECT id, regexp_replace(p, '^\\s+|\\s+$', '', 'g') AS name, i
  FROM marked, unnest(string_split(t, ',')) WITH ORDINALITY AS u(p, i)
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY i) AS INTEGER) AS position, name
FROM pieces WHERE name <> ''"""

EXPAND_CATEGORIES = """
SELECT DISTINCT code, name FROM taxonomy
WHERE starts_with(code, 'cs.LG') OR starts_with(code, 'cs.AI') OR starts_with(code, 'cs.CV')"""

FILTER_CATEGORIES_EXACT = "WITH " + CURRENT_CTE + """,
codes AS (
  SELECT DISTINCT code FROM taxonomy
  WHERE starts_with(code, 'cs.LG') OR starts_with(code, 'cs.AI') OR starts_with(code, 'cs.CV')
),
pieces AS (
  SELECT id, categories, unnest(regexp_split_to_array(categories, '\\s+')) AS c FROM cur
)
SELECT id, any_value(categories) AS categories, list_sort(list(DISTINCT c)) AS matched
FROM pieces JOIN codes ON c = code
GROUP BY id"""

TRIAL_CORPUS = "WITH " + CORPUS_CTE + """
SELECT id, title, abstract, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM corpus ORDER BY id LIMIT 1000"""

ABSTRACT_LENGTH_STATS = "WITH " + CORPUS_CTE + """,
l AS (SELECT CAST(length(abstract) AS DOUBLE) AS n FROM corpus)
SELECT count(*) AS n,
       round_even(avg(n), 2) AS mean,
       round_even(quantile_cont(n, 0.5), 2) AS median,
       round_even(stddev_pop(n), 2) AS stddev,
       round_even(quantile_cont(n, 0.01), 0) AS p01,
       round_even(quantile_cont(n, 0.99), 0) AS p99
FROM l"""

ABSTRACT_LENGTH_HISTOGRAM = "WITH " + CORPUS_CTE + """,
l AS (SELECT CAST(length(abstract) AS BIGINT) AS n FROM corpus),
mm AS (SELECT min(n) AS lo, max(n) AS hi FROM l),
bins AS (
  SELECT CAST(b AS INTEGER) AS bin FROM mm, range(0, CASE WHEN hi > lo THEN 200 ELSE 1 END) r(b)
),
counted AS (
  SELECT CAST(CASE WHEN hi > lo THEN least((n - lo) * 200 // (hi - lo), 199) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS n
  FROM l, mm GROUP BY 1
)
SELECT bins.bin,
       lo + bins.bin * (CASE WHEN hi > lo THEN (hi - lo) / 200.0 ELSE 0.0 END) AS lower,
       lo + (bins.bin + 1) * (CASE WHEN hi > lo THEN (hi - lo) / 200.0 ELSE 0.0 END) AS upper,
       coalesce(counted.n, 0) AS n
FROM bins CROSS JOIN mm LEFT JOIN counted USING (bin)"""

CATEGORY_TRENDS = "WITH " + CORPUS_CTE + """,
codes AS (SELECT DISTINCT id, year, unnest(regexp_split_to_array(category, '\\s+')) AS category FROM corpus),
years AS (SELECT year, count(*) AS total FROM corpus GROUP BY year)
SELECT category, year, count(*) AS papers, count(*) / any_value(total) AS share
FROM codes JOIN years USING (year) WHERE category <> '' GROUP BY category, year"""

SUBMITTER_ACTIVITY = "WITH " + CURRENT_CTE + """,
years AS (
  SELECT id, TRY_CAST(split_part(v.created, ' ', 4) AS INTEGER) AS year
  FROM (SELECT id, unnest(versions) AS v FROM cur)
)
SELECT submitter, count(DISTINCT id) AS papers, min(year) AS first_year, max(year) AS last_year
FROM cur LEFT JOIN years USING (id) WHERE submitter <> '' GROUP BY submitter"""
