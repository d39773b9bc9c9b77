-- The ten most linked events of each day.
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
latest AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_time DESC, line_no DESC, file_name DESC) = 1
),
idx_days AS (
  SELECT url, event_id, event_date, CAST(unnest(generate_series(event_date, event_date + 7, INTERVAL 1 DAY)) AS DATE) AS day
  FROM latest WHERE url IS NOT NULL AND event_date IS NOT NULL
),
idx AS (
  SELECT url, day, event_id, event_date FROM idx_days
  QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY event_date DESC, event_id ASC) = 1
),
po_l AS (SELECT DISTINCT file_name, line_no, line FROM post_lines),
po AS (
  SELECT file_name, line_no, line FROM po_l WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
posts AS (
  SELECT file_name, line_no,
    TRY_CAST(json_extract(line, '$.id') AS BIGINT) AS post_id,
    CASE WHEN json_extract_string(line, '$.created_at') LIKE '% %' THEN
      try_strptime(regexp_extract(json_extract_string(line, '$.created_at'), '^[^ ]* (.*)$', 1), '%b %d %H:%M:%S +0000 %Y') END AS posted_at,
    CASE WHEN json_type(line, '$.entities.urls') = 'ARRAY' THEN
      list_transform(CAST(json_extract(line, '$.entities.urls') AS JSON[]), lambda u: json_extract_string(u, '$.expanded_url')) END AS urls,
    json_extract_string(line, '$.full_text') AS text
  FROM po
),
matched AS (
  SELECT p.file_name, p.line_no, p.post_id, p.posted_at, p.urls[1] AS first_url, i.event_id, i.event_date
  FROM posts p JOIN idx i ON i.url = p.urls[1] AND i.day = CAST(p.posted_at AS DATE)
  WHERE p.posted_at IS NOT NULL AND len(p.urls) > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, event_id, n_posts FROM (
  SELECT CAST(posted_at AS DATE) AS day, event_id, count(*) AS n_posts,
    row_number() OVER (PARTITION BY CAST(posted_at AS DATE) ORDER BY count(*) DESC, event_id) AS rank
  FROM matched GROUP BY 1, 2
) WHERE rank <= 10
