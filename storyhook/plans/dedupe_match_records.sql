-- First delivery of each distinct result record.
WITH
m AS (
  SELECT partition, "offset", msg_ts, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN json_array_length(value) END AS n
  FROM match_messages
)
SELECT partition, "offset", msg_ts, n_deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY value) AS n_deliveries,
    row_number() OVER (PARTITION BY value ORDER BY msg_ts, partition, "offset") AS k
  FROM m
) WHERE k = 1
