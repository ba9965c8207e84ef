-- Distinct non-empty line texts with the bucket of the month written in field 2.
WITH d AS (
  SELECT DISTINCT t AS line FROM (SELECT regexp_replace(line, '\r$', '') AS t FROM access_lines) WHERE t <> ''
), p AS (SELECT line, substr(string_split(line, chr(4))[2], 1, 7) AS month FROM d)
SELECT CAST(CASE
         WHEN month IN ('2014-01', '2014-02', '2014-03', '2014-04', '2014-05', '2014-06',
                        '2014-07', '2014-08', '2014-09', '2014-10', '2014-11', '2014-12')
         THEN CAST(substr(month, 6, 2) AS INTEGER) - 1
         ELSE 12 END AS INTEGER) AS bucket,
       line
FROM p
