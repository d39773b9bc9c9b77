-- The ten oldest result records.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
)
SELECT partition, "offset", msg_ts,
  CASE WHEN n = 13 AND json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]') END AS post_time,
  CASE WHEN n = 13 AND json_type(value, '$[2]') = 'VARCHAR' THEN json_extract_string(value, '$[2]') END AS text,
  CASE WHEN n = 13 THEN TRY_CAST(json_extract(value, '$[3]') AS BIGINT) END AS event_id
FROM m ORDER BY msg_ts, partition, "offset" LIMIT 10
