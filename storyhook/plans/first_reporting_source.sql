-- First source to mention each event.
WITH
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
),
spans AS (
  SELECT *,
    CAST(trunc((epoch(mention_ts) - epoch(event_ts)) / 60) AS BIGINT) AS span_minutes,
    CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') AND regexp_full_match(mention_time, '[+-]?[0-9]+')
      THEN TRY_CAST(trunc((TRY_CAST(mention_time AS BIGINT) - TRY_CAST(event_time AS BIGINT)) / 86400) AS INTEGER) END AS span_legacy
  FROM mentions
)
SELECT event_id, source_name AS first_source, mention_ts AS first_mention_ts, span_minutes AS lead_minutes
FROM spans WHERE mention_ts IS NOT NULL AND source_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY mention_ts, source_name, span_minutes NULLS LAST) = 1
