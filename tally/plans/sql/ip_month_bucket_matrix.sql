-- Distinct line texts per (address-range bucket, month bucket).
WITH d AS (
  SELECT DISTINCT t AS line FROM (SELECT regexp_replace(line, '\r$', '') AS t FROM access_lines) WHERE t <> ''
), p AS (
  SELECT split_part(split_part(line, chr(4), 1), '.', 1) AS prefix,
         substr(string_split(line, chr(4))[2], 1, 7) AS month
  FROM d
)
SELECT CAST(CASE
         WHEN prefix IN ('10', '172', '192') THEN 0
         WHEN prefix IN ('41', '102', '105') THEN 1
         WHEN prefix IN ('62', '81', '217') THEN 2
         WHEN prefix = '200' THEN 3
         WHEN prefix = '9' THEN 4
         WHEN prefix = '17' THEN 5
         ELSE 6 END AS INTEGER) AS ip_bucket,
       CAST(CASE
         WHEN month IN ('2014-01', '2014-02', '2014-03', '2014-04', '2014-05', '2014-06',
                        '2014-07', '2014-08', '2014-09', '2014-10', '2014-11', '2014-12')
         THEN CAST(substr(month, 6, 2) AS INTEGER) - 1
         ELSE 12 END AS INTEGER) AS month_bucket,
       count(*)::BIGINT AS lines
FROM p
GROUP BY 1, 2
