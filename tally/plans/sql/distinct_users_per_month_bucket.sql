-- Distinct user names per month bucket of the written time.
WITH p AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(4)) AS f FROM access_lines),
m AS (SELECT substr(f[2], 1, 7) AS month, f[3] AS user_name FROM p)
SELECT CAST(CASE
         WHEN month IN ('2014-01', '2014-02', '2014-03', '2014-04', '2014-05', '2014-06',
                        '2014-07', '2014-08', '2014-09', '2014-10', '2014-11', '2014-12')
         THEN CAST(substr(month, 6, 2) AS INTEGER) - 1
         ELSE 12 END AS INTEGER) AS bucket,
       count(DISTINCT user_name)::BIGINT AS users
FROM m
WHERE user_name IS NOT NULL
GROUP BY 1
