-- One row per line id with its fields, address prefix and written month.
WITH d AS (SELECT DISTINCT line_id, regexp_replace(line, '\r$', '') AS t FROM access_lines),
p AS (SELECT line_id, t, string_split(t, chr(4)) AS f FROM d)
SELECT line_id, t AS line, f[1] AS ip, f[2] AS ts_text, f[3] AS user_name,
       split_part(f[1], '.', 1) AS ip_prefix,
       CASE WHEN length(f[2]) >= 7 THEN substr(f[2], 1, 7) END AS month
FROM p
