-- Distinct articles on each event, numbered by first mention, then URL.
WITH f AS (
  SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS f FROM mention_lines
), m AS (
  SELECT CAST(f[1] AS BIGINT) AS event_id, f[6] AS mention_url,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS mention_ts
  FROM f
  WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND f[6] <> ''
), a AS (
  SELECT event_id, mention_url, count(*) AS n_mentions, min(mention_ts) AS first_mention_ts
  FROM m GROUP BY event_id, mention_url
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY first_mention_ts NULLS LAST, mention_url) AS pos,
  mention_url, n_mentions, first_mention_ts
FROM a
