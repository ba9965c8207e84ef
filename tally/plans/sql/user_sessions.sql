-- Visits per user; one ends when the next entry comes more than 30 minutes later.
WITH d AS (
  SELECT DISTINCT line_id, string_split(regexp_replace(line, '\r$', ''), chr(4)) AS f FROM access_lines
), e AS (
  SELECT f[3] AS user_name, f[1] AS ip,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN epoch(try_strptime(f[2], '%Y-%m-%d %H:%M:%S %z'))::BIGINT END AS sec
  FROM d WHERE f[3] <> ''
), o AS (
  SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY user_name ORDER BY sec) > 1800, true) AS opens FROM e WHERE sec IS NOT NULL
), s AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_name ORDER BY sec ROWS UNBOUNDED PRECEDING) AS visit FROM o
)
SELECT user_name, make_timestamp(min(sec) * 1000000) AS started_at, make_timestamp(max(sec) * 1000000) AS ended_at,
       count(*)::BIGINT AS entries, count(DISTINCT ip)::BIGINT AS addresses
FROM s GROUP BY user_name, visit
