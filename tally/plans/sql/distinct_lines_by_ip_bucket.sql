-- Distinct non-empty line texts with the address-range bucket of their first field.
WITH d AS (
  SELECT DISTINCT t AS line FROM (SELECT regexp_replace(line, '\r$', '') AS t FROM access_lines) WHERE t <> ''
), p AS (SELECT line, split_part(split_part(line, chr(4), 1), '.', 1) AS prefix FROM d)
SELECT CAST(CASE
         WHEN prefix IN ('10', '172', '192') THEN 0
         WHEN prefix IN ('41', '102', '105') THEN 1
         WHEN prefix IN ('62', '81', '217') THEN 2
         WHEN prefix = '200' THEN 3
         WHEN prefix = '9' THEN 4
         WHEN prefix = '17' THEN 5
         ELSE 6 END AS INTEGER) AS bucket,
       line
FROM p
