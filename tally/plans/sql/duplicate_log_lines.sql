-- Non-empty line texts carried by two or more distinct line ids.
SELECT t AS line, count(DISTINCT line_id)::BIGINT AS entries
FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM access_lines)
WHERE t <> ''
GROUP BY t
HAVING count(DISTINCT line_id) >= 2
