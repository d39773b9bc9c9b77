-- Enriched posts of event 400000001 with coverage and sources.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
)
SELECT partition, "offset",
  CASE WHEN json_type(value, '$[2]') = 'VARCHAR' THEN json_extract_string(value, '$[2]') END AS text,
  try_strptime(CASE WHEN json_type(value, '$[0]') = 'VARCHAR' THEN json_extract_string(value, '$[0]') END, '%Y%m%d %H:%M:%S') AS posted_at,
  CASE WHEN json_type(value, '$[5]') = 'VARCHAR' THEN json_extract_string(value, '$[5]') END AS keywords,
  TRY_CAST(json_extract(value, '$[6]') AS INTEGER) AS n_mentions,
  TRY_CAST(json_extract(value, '$[9]') AS BIGINT) AS n_reports,
  CASE WHEN TRY_CAST(json_extract(value, '$[10]') AS BIGINT) >= 1440 THEN 'Covered for ' || CAST(TRY_CAST(json_extract(value, '$[10]') AS DOUBLE) / 1440 AS VARCHAR) || ' days'
    ELSE 'Covered for less than one day' END AS coverage_label,
  list_filter(string_split(CASE WHEN json_type(value, '$[11]') = 'VARCHAR' THEN json_extract_string(value, '$[11]') END, chr(9)), lambda x: x <> '') AS source_names,
  CAST(coalesce(len(list_filter(string_split(CASE WHEN json_type(value, '$[12]') = 'VARCHAR' THEN json_extract_string(value, '$[12]') END, chr(9)), lambda x: x <> '')), 0) AS INTEGER) AS n_mention_urls
FROM m WHERE n = 13 AND TRY_CAST(json_extract(value, '$[3]') AS BIGINT) = 400000001
