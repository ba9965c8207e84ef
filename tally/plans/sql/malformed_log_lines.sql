-- Line ids whose line lacks the address, local time and user name shape, with the first failing check.
WITH d AS (SELECT DISTINCT line_id, regexp_replace(line, '\r$', '') AS t FROM access_lines),
p AS (SELECT line_id, t, string_split(t, chr(4)) AS f FROM d),
c AS (
  SELECT line_id, t AS line,
         CASE
           WHEN len(f) <> 3 THEN 'fields'
           WHEN NOT regexp_full_match(f[1], '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN 'address'
           WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN 'time'
           WHEN f[3] = '' THEN 'user'
         END AS problem
  FROM p
)
SELECT line_id, line, problem FROM c WHERE problem IS NOT NULL
