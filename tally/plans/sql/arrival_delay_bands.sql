-- Distinct line ids per writing server and arrival delay band (received minus written instant).
WITH d AS (
  SELECT DISTINCT line_id, source_host, received_at, regexp_replace(line, '\r$', '') AS t FROM access_lines
), p AS (
  SELECT line_id, source_host, received_at, string_split(t, chr(4))[2] AS ts FROM d
), w AS (
  SELECT line_id, source_host, received_at,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S %z') END AS written
  FROM p
)
SELECT source_host,
       CASE WHEN written IS NULL THEN 'unparsed'
            WHEN epoch(received_at) - epoch(written) < 0 THEN 'early'
            WHEN epoch(received_at) - epoch(written) < 3600 THEN 'under_1h'
            WHEN epoch(received_at) - epoch(written) < 259200 THEN '1h_to_72h'
            ELSE 'over_72h' END AS band,
       count(DISTINCT line_id)::BIGINT AS lines
FROM w
GROUP BY 1, 2
