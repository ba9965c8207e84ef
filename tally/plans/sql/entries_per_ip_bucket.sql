-- Distinct line ids per address-range bucket, every line counted.
WITH p AS (
  SELECT line_id, split_part(split_part(regexp_replace(line, '\r$', ''), chr(4), 1), '.', 1) AS prefix
  FROM access_lines
)
SELECT CAST(CASE
         WHEN prefix IN ('10', '172', '192') THEN 0
         WHEN prefix IN ('41', '102', '105') THEN 1
         WHEN prefix IN ('62', '81', '217') THEN 2
         WHEN prefix = '200' THEN 3
         WHEN prefix = '9' THEN 4
         WHEN prefix = '17' THEN 5
         ELSE 6 END AS INTEGER) AS bucket,
       count(DISTINCT line_id)::BIGINT AS lines
FROM p
GROUP BY 1
