-- Mentions filed in a later month than their event.
WITH
ev_l AS (SELECT DISTINCT file_name, line_no, line FROM event_lines),
ev_f AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM ev_l),
events AS (
  SELECT file_name, line_no,
    try_strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS batch_time,
    CAST(f[1] AS BIGINT) AS event_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS event_date,
    nullif(f[7], '') AS actor1, nullif(f[17], '') AS actor2,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END AS n_mentions,
    CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END AS n_sources,
    CASE WHEN regexp_full_match(f[34], '[+-]?[0-9]+') THEN TRY_CAST(f[34] AS INTEGER) END AS n_articles,
    nullif(f[61], '') AS url
  FROM ev_f
  WHERE len(f) = 61 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
me_l AS (SELECT DISTINCT file_name, line_no, line FROM mention_lines),
me_f AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM me_l),
mentions AS (
  SELECT file_name, line_no,
    CAST(f[1] AS BIGINT) AS event_id,
    nullif(f[2], '') AS event_time, nullif(f[3], '') AS mention_time,
    CASE WHEN regexp_full_match(f[2], '[0-9]{14}') THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS event_ts,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_ts,
    nullif(f[5], '') AS source_name, nullif(f[6], '') AS mention_url
  FROM me_f
  WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
, months AS (
  SELECT event_id, substr(file_name, 1, 6) AS event_month FROM events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_time, file_name) = 1
)
SELECT m.event_id, mo.event_month, count(*) AS n_mentions,
  count(*) FILTER (WHERE substr(m.file_name, 1, 6) <> mo.event_month) AS n_other_month
FROM mentions m JOIN months mo USING (event_id)
GROUP BY m.event_id, mo.event_month
HAVING count(*) FILTER (WHERE substr(m.file_name, 1, 6) <> mo.event_month) > 0
