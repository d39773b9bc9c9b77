-- Rows, lines, malformed lines and lines with unreadable values, by file.
WITH
checked AS (
  SELECT 'events' AS feed, file_name, line_no, len(f) <> 61 OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL AS bad_line,
    (f[2] <> '' AND (NOT regexp_full_match(f[2], '[0-9]{8}') OR try_strptime(f[2], '%Y%m%d') IS NULL))
    OR (f[32] <> '' AND (NOT regexp_full_match(f[32], '[+-]?[0-9]+') OR TRY_CAST(f[32] AS INTEGER) IS NULL))
    OR (f[33] <> '' AND (NOT regexp_full_match(f[33], '[+-]?[0-9]+') OR TRY_CAST(f[33] AS INTEGER) IS NULL))
    OR (f[34] <> '' AND (NOT regexp_full_match(f[34], '[+-]?[0-9]+') OR TRY_CAST(f[34] AS INTEGER) IS NULL)) AS bad_value
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM event_lines)
  UNION ALL
  SELECT 'mentions' AS feed, file_name, line_no, len(f) <> 16 OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL AS bad_line,
    (f[2] <> '' AND (NOT regexp_full_match(f[2], '[0-9]{14}') OR try_strptime(f[2], '%Y%m%d%H%M%S') IS NULL)) OR (f[3] <> '' AND (NOT regexp_full_match(f[3], '[0-9]{14}') OR try_strptime(f[3], '%Y%m%d%H%M%S') IS NULL)) AS bad_value
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM mention_lines)
  UNION ALL
  SELECT 'posts', file_name, line_no, NOT ok,
    CASE WHEN ok THEN json_extract_string(line, '$.created_at') IS NOT NULL AND
      try_strptime(regexp_extract(json_extract_string(line, '$.created_at'), '^[^ ]* (.*)$', 1), '%b %d %H:%M:%S +0000 %Y') IS NULL END
  FROM (SELECT *, json_valid(line) AND coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok FROM post_lines)
),
lines AS (
  SELECT feed, file_name, line_no, count(*) AS copies, bool_or(bad_line) AS bad_line, bool_or(bad_value AND NOT bad_line) AS bad_value
  FROM checked GROUP BY ALL
)
SELECT feed, file_name, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_lines,
  count(*) FILTER (bad_line) AS n_malformed, count(*) FILTER (bad_value) AS n_bad_values
FROM lines GROUP BY feed, file_name
