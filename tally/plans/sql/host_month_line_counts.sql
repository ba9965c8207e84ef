-- Distinct line ids per writing server and month bucket.
WITH m AS (
  SELECT line_id, source_host, substr(string_split(regexp_replace(line, '\r$', ''), chr(4))[2], 1, 7) AS month
  FROM access_lines
)
SELECT source_host,
       CAST(CASE
         WHEN month IN ('2014-01', '2014-02', '2014-03', '2014-04', '2014-05', '2014-06',
                        '2014-07', '2014-08', '2014-09', '2014-10', '2014-11', '2014-12')
         THEN CAST(substr(month, 6, 2) AS INTEGER) - 1
         ELSE 12 END AS INTEGER) AS bucket,
       count(DISTINCT line_id)::BIGINT AS lines
FROM m
GROUP BY 1, 2
