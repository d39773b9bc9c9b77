-- Files of both feeds selected by the prefix 201509.

SELECT 'events' AS feed, file_name, count(DISTINCT line_no) AS n_lines FROM event_lines WHERE starts_with(file_name, '201509') GROUP BY file_name
UNION ALL
SELECT 'mentions' AS feed, file_name, count(DISTINCT line_no) AS n_lines FROM mention_lines WHERE starts_with(file_name, '201509') GROUP BY file_name
