-- The event behind each post: every link, with each shorter form of it, is
-- compared with the events of the week before.
WITH
ev AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT file_name, line_no, line FROM event_lines)
),
latest AS (
  SELECT CAST(f[1] AS BIGINT) AS event_id, nullif(f[61], '') AS url,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS event_date
  FROM ev
  WHERE len(f) = 61 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT)
    ORDER BY try_strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') DESC NULLS LAST, line_no DESC, file_name DESC) = 1
),
events AS (
  SELECT *, rtrim(CASE WHEN contains(url, '://') THEN substr(lower(url), instr(url, '://') + 3) ELSE lower(url) END, '/') AS plain
  FROM latest WHERE url IS NOT NULL AND event_date IS NOT NULL
),
po AS (
  SELECT file_name, line_no, line
  FROM (SELECT file_name, line_no, line FROM post_lines UNION SELECT file_name, line_no, line FROM story_post_lines)
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
posts AS (
  SELECT TRY_CAST(json_extract(line, '$.id') AS BIGINT) AS post_id,
    CASE WHEN json_extract_string(line, '$.created_at') LIKE '% %' THEN
      try_strptime(regexp_extract(json_extract_string(line, '$.created_at'), '^[^ ]* (.*)$', 1), '%b %d %H:%M:%S +0000 %Y') END AS posted_at,
    CASE WHEN json_type(line, '$.entities.urls') = 'ARRAY' THEN
      list_transform(CAST(json_extract(line, '$.entities.urls') AS JSON[]), lambda u: json_extract_string(u, '$.expanded_url')) END AS urls
  FROM po WHERE TRY_CAST(json_extract(line, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(line, '$.id') AS BIGINT) ORDER BY file_name, line_no) = 1
),
links AS (
  SELECT post_id, posted_at, unnest(urls) AS link, generate_subscripts(urls, 1) AS pos FROM posts WHERE posted_at IS NOT NULL
),
starts AS (
  SELECT *, unnest(range(0, length(link) + 1)) AS lost FROM links WHERE link IS NOT NULL
),
forms AS (
  SELECT *, left(link, length(link) - lost) AS start FROM starts
  WHERE lost = 0 OR substr(link, length(link) - lost + 1, 1) IN ('?', '&', '#')
),
plain AS (
  SELECT *, rtrim(CASE WHEN contains(start, '://') THEN substr(lower(start), instr(start, '://') + 3) ELSE lower(start) END, '/') AS plain
  FROM forms
)
SELECT post_id, posted_at, link, link = url AS is_exact, event_id, event_date
FROM plain JOIN events USING (plain)
WHERE event_date BETWEEN CAST(posted_at AS DATE) - 7 AND CAST(posted_at AS DATE)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY link = url DESC, pos, lost, event_date DESC, event_id) = 1
