-- Malformed lines of both feeds.

SELECT DISTINCT 'events' AS feed, file_name, line_no, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
  CASE WHEN len(string_split(line, chr(9))) <> 61 THEN 'field_count' ELSE 'event_id' END AS reason
FROM event_lines
WHERE len(string_split(line, chr(9))) <> 61 OR NOT regexp_full_match(string_split(line, chr(9))[1], '[+-]?[0-9]+')
   OR TRY_CAST(string_split(line, chr(9))[1] AS BIGINT) IS NULL
UNION ALL
SELECT DISTINCT 'mentions' AS feed, file_name, line_no, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
  CASE WHEN len(string_split(line, chr(9))) <> 16 THEN 'field_count' ELSE 'event_id' END AS reason
FROM mention_lines
WHERE len(string_split(line, chr(9))) <> 16 OR NOT regexp_full_match(string_split(line, chr(9))[1], '[+-]?[0-9]+')
   OR TRY_CAST(string_split(line, chr(9))[1] AS BIGINT) IS NULL
