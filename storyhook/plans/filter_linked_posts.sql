-- Post records with a time and at least one link.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM post_messages
),
p AS (
  SELECT partition, "offset",
    CASE WHEN n = 3 THEN try_strptime(CASE WHEN json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]') END, '%Y%m%d %H:%M:%S') END AS posted_at,
    CASE WHEN n = 3 AND json_type(value, '$[1]') = 'ARRAY' THEN
      list_transform(CAST(json_extract(value, '$[1]') AS JSON[]), lambda u: json_extract_string(u, '$')) END AS urls,
    CASE WHEN n = 3 THEN CASE WHEN json_type(value, '$[2]') = 'VARCHAR' THEN json_extract_string(value, '$[2]') END END AS text
  FROM m
)
SELECT partition, "offset", posted_at, urls, text FROM p WHERE posted_at IS NOT NULL AND len(urls) > 0
