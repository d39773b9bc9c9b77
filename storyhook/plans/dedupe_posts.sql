-- One copy per post id: smallest file name, then line number.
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
SELECT post_id, file_name, line_no, posted_at, urls, text, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY post_id) AS n_copies,
    row_number() OVER (PARTITION BY post_id ORDER BY file_name, line_no) AS k
  FROM posts WHERE post_id IS NOT NULL
) WHERE k = 1
