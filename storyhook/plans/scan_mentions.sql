-- Typed mentions: one row per distinct well-formed mention line (16 fields).
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM mention_lines
), f AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM l
)
SELECT file_name, line_no,
  CAST(f[1] AS BIGINT) AS event_id,
  nullif(f[2], '') AS event_time,
  nullif(f[3], '') AS mention_time,
  CASE WHEN regexp_full_match(f[2], '[0-9]{14}') THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS event_ts,
  CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_ts,
  nullif(f[5], '') AS source_name,
  nullif(f[6], '') AS mention_url
FROM f
WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
