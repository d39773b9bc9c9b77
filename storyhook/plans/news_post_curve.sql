-- News mentions and linking posts of each event by day, with running totals.
WITH f AS (
  SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS f FROM mention_lines
), m AS (
  SELECT CAST(f[1] AS BIGINT) AS event_id,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS ts
  FROM f
  WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), v AS (
  SELECT DISTINCT value FROM match_messages WHERE json_valid(value) AND json_type(value) = 'ARRAY'
), r AS (
  SELECT TRY_CAST(value ->> '$[3]' AS BIGINT) AS event_id, try_strptime(value ->> '$[0]', '%Y%m%d %H:%M:%S') AS ts
  FROM v
  WHERE json_array_length(value) = 13 AND json_type(value, '$[3]') IN ('UBIGINT', 'BIGINT')
), d AS (
  SELECT event_id, CAST(ts AS DATE) AS day, sum(news) AS n_mentions, sum(post) AS n_posts
  FROM (SELECT *, 1 AS news, 0 AS post FROM m UNION ALL SELECT *, 0, 1 FROM r)
  WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT event_id, day, CAST(n_mentions AS BIGINT) AS n_mentions, CAST(n_posts AS BIGINT) AS n_posts,
  CAST(sum(n_mentions) OVER w AS BIGINT) AS mentions_so_far, CAST(sum(n_posts) OVER w AS BIGINT) AS posts_so_far
FROM d WINDOW w AS (PARTITION BY event_id ORDER BY day)
