-- Enriched records as text, post time and event id.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
)
SELECT partition, "offset",
  CASE WHEN json_type(value, '$[2]') = 'VARCHAR' THEN json_extract_string(value, '$[2]') END AS text,
  try_strptime(CASE WHEN json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]') END, '%Y%m%d %H:%M:%S') AS posted_at,
  TRY_CAST(json_extract(value, '$[3]') AS BIGINT) AS event_id
FROM m WHERE n = 13
