-- Distinct line ids per user name (field 3 as written).
SELECT user_name, count(DISTINCT line_id)::BIGINT AS lines
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(4))[3] AS user_name FROM access_lines)
WHERE user_name IS NOT NULL
GROUP BY user_name
