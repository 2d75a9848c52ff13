"""Expected-result SQL (DuckDB) for the export-file jobs.

The same parsing rules as :mod:`listlens.sources.exports`, written as SQL
so tests can compare the Spark plans with an independent engine.  Each
``*_PARSED`` fragment is a chain of CTEs ending in ``parsed``: one row per
non-empty data line of every distinct delivery, with a ``valid`` flag and
the typed column values.
"""

from __future__ import annotations

from listlens.plans.common import TOKENS_CTE
from listlens.sources.exports import CATALOG_EXPORT, LIST_EXPORT, ExportLayout

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _parsed_ctes(table: str, layout: ExportLayout) -> str:
    n = len(layout.columns)
    names = ", ".join(f"'{c}'" for c in layout.columns)

    def raw(c: str) -> str:
        f = f"fields[list_position(header, '{c}')]"
        return (f"nullif(CASE WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') "
                f"ELSE {f} END, '')")

    values = ",\n         ".join(f"{raw(c)} AS v_{c}" for c in layout.columns)
    checks = [f"header IS NOT NULL AND len(header) = {n} AND len(list_distinct(header)) = {n}",
              f"list_has_all(header, [{names}])", "well", f"len(fields) = {n}"]
    checks += [f"v_{c} IS NOT NULL" for c in layout.required]
    checks += [f"(v_{c} IS NULL OR (regexp_full_match(v_{c}, '-?[0-9]+') AND TRY_CAST(v_{c} AS BIGINT) IS NOT NULL))"
               for c in layout.integers]
    typed = ", ".join(f"TRY_CAST(v_{c} AS BIGINT) AS {c}" if c in layout.integers else f"v_{c} AS {c}"
                      for c in layout.columns)
    return f"""lines AS (
  SELECT DISTINCT ON (batch_id, arrived_at, line_no) batch_id, arrived_at, line_no, file_name, exported_at, line,
         regexp_replace(line, '\\r$', '') AS text
  FROM {table}
),
headers AS (
  SELECT batch_id, arrived_at,
         string_split(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, ',') AS header
  FROM lines WHERE line_no = 1
),
data AS (
  SELECT l.*, h.header,
         regexp_full_match(l.text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS well,
         regexp_extract_all(',' || l.text, ',({_FIELD})', 1) AS fields
  FROM lines l LEFT JOIN headers h ON h.batch_id = l.batch_id AND h.arrived_at = l.arrived_at
  WHERE l.line_no > 1 AND l.text <> ''
),
valued AS (
  SELECT *,
         {values}
  FROM data
),
parsed AS (
  SELECT batch_id, arrived_at, line_no, file_name, exported_at, line,
         coalesce({' AND '.join(checks)}, false) AS valid,
         {typed}
  FROM valued
)"""


LIST_PARSED = _parsed_ctes("list_export_lines", LIST_EXPORT)
CATALOG_PARSED = _parsed_ctes("catalog_export_lines", CATALOG_EXPORT)

LOAD_LIST_EXPORTS_SQL = f"""WITH {LIST_PARSED}
SELECT batch_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, id, anime_id, my_score, my_status, user_id,
       gender, age
FROM parsed WHERE valid"""

LOAD_CATALOG_EXPORTS_SQL = f"""WITH {CATALOG_PARSED}
SELECT batch_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, anime_id, studio, genre FROM parsed WHERE valid"""


def _manifest(parsed: str, with_header: bool) -> str:
    header_col = (",\n         max(CASE WHEN line_no = 1 THEN CASE WHEN starts_with(text, chr(65279)) "
                  "THEN substr(text, 2) ELSE text END END) AS header") if with_header else ""
    header_out = "d.header, " if with_header else ""
    return f"""WITH {parsed},
deliveries AS (
  SELECT batch_id, arrived_at, min(file_name) AS file_name, min(exported_at) AS exported_at{header_col}
  FROM lines GROUP BY batch_id, arrived_at
),
counts AS (
  SELECT batch_id, arrived_at, count(*) AS data_lines, count(*) FILTER (WHERE valid) AS valid_lines
  FROM parsed GROUP BY batch_id, arrived_at
)
SELECT d.batch_id, CAST(d.arrived_at AS TIMESTAMP) AS arrived_at, d.file_name,
       CAST(d.exported_at AS TIMESTAMP) AS exported_at, {header_out}
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.valid_lines, 0) AS valid_lines,
       coalesce(c.data_lines - c.valid_lines, 0) AS rejected_lines,
       EXISTS (SELECT 1 FROM deliveries e WHERE e.batch_id = d.batch_id AND e.arrived_at < d.arrived_at) AS redelivery,
       EXISTS (SELECT 1 FROM deliveries e WHERE e.batch_id <> d.batch_id AND e.arrived_at < d.arrived_at
               AND e.exported_at > d.exported_at) AS late
FROM deliveries d LEFT JOIN counts c ON c.batch_id = d.batch_id AND c.arrived_at = d.arrived_at"""


LIST_EXPORT_MANIFEST_SQL = _manifest(LIST_PARSED, False)
CATALOG_EXPORT_MANIFEST_SQL = _manifest(CATALOG_PARSED, True)

# The keyed list table after all valid lines: per id, the row applied last.
MERGED_LISTS_CTE = LIST_PARSED + """,
list_versions AS (
  SELECT id, anime_id, my_score, my_status, user_id, gender, age,
         NULL::TIMESTAMPTZ AS o_arrived, NULL::BIGINT AS o_batch, NULL::BIGINT AS o_line FROM anime_lists
  UNION ALL
  SELECT id, anime_id, my_score, my_status, user_id, gender, age, arrived_at, batch_id, line_no FROM parsed WHERE valid
),
merged_lists AS (
  SELECT id, anime_id, my_score, my_status, user_id, gender, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY o_arrived DESC NULLS LAST, o_batch DESC NULLS LAST,
                                 o_line DESC NULLS LAST) AS rn FROM list_versions) WHERE rn = 1
)"""

MERGED_CATALOG_CTE = CATALOG_PARSED + """,
catalog_versions AS (
  SELECT anime_id, studio, genre, NULL::TIMESTAMPTZ AS o_arrived, NULL::BIGINT AS o_batch, NULL::BIGINT AS o_line
  FROM anime_catalog
  UNION ALL
  SELECT anime_id, studio, genre, arrived_at, batch_id, line_no FROM parsed WHERE valid
),
merged_catalog AS (
  SELECT anime_id, studio, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY o_arrived DESC NULLS LAST, o_batch DESC NULLS LAST,
                                 o_line DESC NULLS LAST) AS rn FROM catalog_versions) WHERE rn = 1
)"""

UPSERT_LIST_ENTRIES_SQL = f"WITH {MERGED_LISTS_CTE} SELECT * FROM merged_lists"
UPSERT_CATALOG_SQL = f"WITH {MERGED_CATALOG_CTE} SELECT * FROM merged_catalog"

LIST_MERGE_SUMMARY_SQL = f"""WITH {LIST_PARSED},
events AS (
  SELECT NULL::BIGINT AS batch_id, NULL::TIMESTAMPTZ AS arrived_at, NULL::BIGINT AS line_no, false AS is_line,
         id, anime_id, my_score, my_status, user_id, gender, age FROM anime_lists
  UNION ALL
  SELECT batch_id, arrived_at, line_no, true, id, anime_id, my_score, my_status, user_id, gender, age
  FROM parsed WHERE valid
),
judged AS (
  SELECT batch_id, arrived_at, is_line,
         CASE WHEN lag(id) OVER w IS NULL THEN 'inserted'
              WHEN lag(anime_id) OVER w IS NOT DISTINCT FROM anime_id AND lag(my_score) OVER w IS NOT DISTINCT FROM my_score
               AND lag(my_status) OVER w IS NOT DISTINCT FROM my_status AND lag(user_id) OVER w IS NOT DISTINCT FROM user_id
               AND lag(gender) OVER w IS NOT DISTINCT FROM gender AND lag(age) OVER w IS NOT DISTINCT FROM age
              THEN 'unchanged' ELSE 'updated' END AS outcome
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY arrived_at NULLS FIRST, batch_id NULLS FIRST, line_no NULLS FIRST)
)
SELECT batch_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'updated') AS updated,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged
FROM judged WHERE is_line GROUP BY batch_id, arrived_at"""

STREAM_TITLE_LINE_COUNTS_SQL = f"""WITH {LIST_PARSED}
SELECT anime_id, count(*) AS lines
FROM (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, anime_id FROM parsed WHERE valid)
GROUP BY anime_id"""

STREAM_HOURLY_EXPORT_COUNTS_SQL = f"""WITH {LIST_PARSED},
deliveries AS (SELECT batch_id, arrived_at, min(exported_at) AS exported_at FROM lines GROUP BY batch_id, arrived_at),
on_time AS (
  SELECT d.batch_id, d.arrived_at FROM deliveries d
  WHERE NOT coalesce(d.exported_at < (SELECT max(e.exported_at) FROM deliveries e WHERE e.arrived_at < d.arrived_at)
                                     - INTERVAL 24 HOUR, false)
),
counted AS (
  SELECT DISTINCT ON (l.batch_id, l.line_no) l.batch_id, l.line_no, l.exported_at
  FROM lines l JOIN on_time o ON o.batch_id = l.batch_id AND o.arrived_at = l.arrived_at
  WHERE l.text <> ''
),
valid_keys AS (SELECT DISTINCT batch_id, line_no FROM parsed WHERE valid)
SELECT CAST(date_trunc('hour', CAST(c.exported_at AS TIMESTAMP)) AS TIMESTAMP) AS hour,
       count(DISTINCT c.batch_id) AS files, count(v.batch_id) AS valid_lines
FROM counted c LEFT JOIN valid_keys v ON v.batch_id = c.batch_id AND v.line_no = c.line_no
GROUP BY 1"""

_MERGED_USERS = """merged_users AS (
  SELECT user_id, gender, age FROM (
    SELECT user_id, gender, age, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn FROM merged_lists)
  WHERE rn = 1
)"""

STREAM_GENDER_SHARE_SQL = f"""WITH {MERGED_LISTS_CTE},
{_MERGED_USERS}
SELECT gender, CAST(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM merged_users) * 100 AS FLOAT) AS percentage
FROM merged_users GROUP BY gender"""

STREAM_TOP_TITLE_GENRE_SQL = f"""WITH {MERGED_LISTS_CTE}
SELECT t.anime_id,
       CASE WHEN c.anime_id IS NULL THEN 'Genre not found for the specified animeId' ELSE c.genre END AS anime_genre
FROM (SELECT anime_id FROM merged_lists GROUP BY anime_id ORDER BY count(*) DESC, anime_id ASC NULLS LAST LIMIT 1) t
LEFT JOIN anime_catalog c ON c.anime_id = t.anime_id"""

_CATALOG_AS_MERGED = MERGED_CATALOG_CTE.replace("lines AS (", "catalog_lines AS (").replace(
    "FROM lines", "FROM catalog_lines").replace("JOIN lines", "JOIN catalog_lines").replace(
    "headers AS (", "catalog_headers AS (").replace("JOIN headers", "JOIN catalog_headers").replace(
    "data AS (", "catalog_data AS (").replace("FROM data", "FROM catalog_data").replace(
    "valued AS (", "catalog_valued AS (").replace("FROM valued", "FROM catalog_valued").replace(
    "parsed AS (", "catalog_parsed AS (").replace("FROM parsed", "FROM catalog_parsed")

_MERGED_TOKENS = TOKENS_CTE.replace("tokens AS (", "merged_tokens AS (").replace("FROM anime_catalog", "FROM merged_catalog")

REFRESH_ALL_ANALYSES_SQL = f"""WITH {MERGED_LISTS_CTE},
{_CATALOG_AS_MERGED},
{_MERGED_USERS},
{_MERGED_TOKENS}
SELECT 'gender_analysis' AS result_table, (SELECT count(*) FROM (SELECT DISTINCT gender FROM merged_users)) AS rows
UNION ALL SELECT 'age_analysis', (SELECT count(*) FROM (SELECT DISTINCT age FROM merged_users))
UNION ALL SELECT 'age_gender_analysis', (SELECT count(*) FROM (SELECT DISTINCT age FROM merged_users))
UNION ALL SELECT 'anime_score_analysis', (SELECT count(*) FROM (SELECT DISTINCT anime_id FROM merged_lists))
UNION ALL SELECT 'anime_genre_analysis', (SELECT least(count(*), 1) FROM merged_lists)
UNION ALL SELECT 'genre_analysis', (SELECT count(*) FROM (SELECT DISTINCT genre_name FROM merged_tokens))"""

TITLE_SCORE_TREND_SQL = f"""
WITH entries AS ({LOAD_LIST_EXPORTS_SQL}),
files AS (SELECT DISTINCT batch_id, arrived_at, exported_at FROM list_export_lines),
firsts AS (SELECT batch_id, line_no, min(arrived_at) AS arrived_at FROM list_export_lines GROUP BY batch_id, line_no)
SELECT anime_id, CAST(date_trunc('month', exported_at) AS DATE) AS month, CAST(avg(my_score) AS FLOAT) AS average_score
FROM entries JOIN firsts USING (batch_id, line_no, arrived_at) JOIN files USING (batch_id, arrived_at)
GROUP BY ALL"""
