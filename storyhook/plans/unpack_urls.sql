-- Mention URLs of enriched records as a list and a count.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
)
SELECT partition, "offset", urls AS mention_urls, CAST(coalesce(len(urls), 0) AS INTEGER) AS n_urls FROM (
  SELECT partition, "offset",
    CASE WHEN json_type(value, '$[12]') = 'VARCHAR' THEN
      list_filter(string_split(json_extract_string(value, '$[12]'), chr(9)), lambda x: x <> '') END AS urls
  FROM m WHERE n = 13
)
