-- Distinct line ids per address prefix (text before the first dot of field 1).
SELECT ip_prefix, count(DISTINCT line_id)::BIGINT AS lines
FROM (SELECT line_id, split_part(split_part(regexp_replace(line, '\r$', ''), chr(4), 1), '.', 1) AS ip_prefix
      FROM access_lines)
GROUP BY ip_prefix
