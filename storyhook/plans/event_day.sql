-- Day of month of each events line.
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
)
SELECT file_name, line_no, day(event_date) AS event_day FROM events
