-- Enriched posts, one row per mentioning URL.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
),
r AS (
  SELECT *, list_filter(string_split(CASE WHEN json_type(value, '$[12]') = 'VARCHAR' THEN json_extract_string(value, '$[12]') END, chr(9)), lambda x: x <> '') AS parts FROM m WHERE n = 13
),
rows_of AS (
  SELECT *, unnest(CASE WHEN len(parts) > 0 THEN range(1, len(parts) + 1) ELSE [NULL] END) AS k FROM r
)
SELECT partition, "offset", CAST(k - 1 AS INTEGER) AS pos,
  CASE WHEN json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]') END AS post_time,
  json_extract_string(value, '$[1][0]') AS first_link,
  CASE WHEN json_type(value, '$[2]') = 'VARCHAR' THEN json_extract_string(value, '$[2]') END AS text,
  TRY_CAST(json_extract(value, '$[3]') AS BIGINT) AS event_id,
  CASE WHEN json_type(value, '$[5]') = 'VARCHAR' THEN json_extract_string(value, '$[5]') END AS keywords,
  TRY_CAST(json_extract(value, '$[6]') AS INTEGER) AS n_mentions,
  TRY_CAST(json_extract(value, '$[7]') AS INTEGER) AS n_articles,
  TRY_CAST(json_extract(value, '$[9]') AS BIGINT) AS n_reports,
  TRY_CAST(json_extract(value, '$[10]') AS BIGINT) AS coverage_minutes,
  CASE WHEN json_type(value, '$[11]') = 'VARCHAR' THEN json_extract_string(value, '$[11]') END AS source_names,
  parts[k] AS mention_url
FROM rows_of
