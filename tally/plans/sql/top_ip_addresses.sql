-- The ten addresses with the most distinct line ids, ties by address bytes.
WITH c AS (
  SELECT ip, count(DISTINCT line_id)::BIGINT AS lines
  FROM (SELECT line_id, split_part(regexp_replace(line, '\r$', ''), chr(4), 1) AS ip FROM access_lines)
  WHERE ip <> ''
  GROUP BY ip
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, ip) AS INTEGER) AS rank, ip, lines
FROM c
ORDER BY lines DESC, ip
LIMIT 10
