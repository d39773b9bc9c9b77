-- Events that two sources share, and which of the two reported them first.
WITH f AS (
  SELECT DISTINCT string_split(line, chr(9)) AS f FROM mention_lines
), m AS (
  SELECT CAST(f[1] AS BIGINT) AS event_id, lower(trim(f[5])) AS source,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS ts
  FROM f
  WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), r AS (
  SELECT event_id, source, min(ts) AS at FROM m WHERE source <> '' AND ts IS NOT NULL GROUP BY event_id, source
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
  count(*) FILTER (WHERE a.at < b.at) AS n_a_first, count(*) FILTER (WHERE b.at < a.at) AS n_b_first
FROM r a JOIN r b ON a.event_id = b.event_id AND a.source < b.source
GROUP BY a.source, b.source
