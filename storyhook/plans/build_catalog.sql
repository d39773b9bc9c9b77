-- The catalog: one row per well-formed events line with its event's mention rollup.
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
),
spans AS (
  SELECT *,
    CAST(trunc((epoch(mention_ts) - epoch(event_ts)) / 60) AS BIGINT) AS span_minutes,
    CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') AND regexp_full_match(mention_time, '[+-]?[0-9]+')
      THEN TRY_CAST(trunc((TRY_CAST(mention_time AS BIGINT) - TRY_CAST(event_time AS BIGINT)) / 86400) AS INTEGER) END AS span_legacy
  FROM mentions
),
rollup AS (
  SELECT event_id, count(*) AS n_reports,
    max(span_minutes) AS coverage_minutes, max(span_legacy) AS coverage_legacy,
    coalesce(list_sort(list_distinct(list(source_name) FILTER (WHERE source_name IS NOT NULL))), []) AS source_names,
    coalesce(list_sort(list(mention_url) FILTER (WHERE mention_url IS NOT NULL)), []) AS mention_urls,
    min(mention_ts) AS first_mention_ts, max(mention_ts) AS last_mention_ts
  FROM spans GROUP BY event_id
)
SELECT e.file_name, e.line_no, e.event_id, e.event_date, day(e.event_date) AS event_day,
  concat_ws(',', e.actor1, e.actor2) AS keywords, e.url, e.n_mentions, e.n_sources, e.n_articles,
  r.n_reports, r.coverage_minutes, r.coverage_legacy, r.source_names, r.mention_urls
FROM events e LEFT JOIN rollup r USING (event_id)
