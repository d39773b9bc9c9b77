-- Per source: events it mentions, those that others mention too, host list.
WITH f AS (
  SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS f FROM mention_lines
), p AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS event_id, lower(trim(f[5])) AS source
  FROM f
  WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND trim(f[5]) <> ''
), h AS (
  SELECT DISTINCT lower(trim(host)) AS host FROM host_allowlist WHERE trim(host) <> ''
), n AS (
  SELECT p.source, count(*) AS n_events,
    count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM p o WHERE o.event_id = p.event_id AND o.source <> p.source)) AS n_corroborated
  FROM p GROUP BY p.source
)
SELECT source, n_events, n_corroborated, n_corroborated / n_events AS share,
  EXISTS (SELECT 1 FROM h WHERE source = host OR ends_with(source, '.' || host)) AS is_listed
FROM n
