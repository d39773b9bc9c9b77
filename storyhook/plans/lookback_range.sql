-- Lookback window of each dated post.
WITH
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
)
SELECT file_name, line_no, CAST(posted_at AS DATE) - 7 AS date_from, CAST(posted_at AS DATE) AS date_to,
  lpad(CAST(greatest(day(posted_at) - 7, 0) AS VARCHAR), 2, '0') AS day_from,
  lpad(CAST(day(posted_at) AS VARCHAR), 2, '0') AS day_to
FROM posts WHERE posted_at IS NOT NULL
