-- The ten blocks most relevant to the saved search terms.
WITH t AS (
  SELECT block_id, regexp_extract_all(body, '[^ \t\n\r\f]+') AS w FROM text_blocks WHERE body IS NOT NULL
), b AS (
  SELECT block_id, w, len(w) AS size, count(*) OVER () AS n, avg(len(w)) OVER () AS mean FROM t WHERE len(w) > 0
), q AS (
  SELECT DISTINCT pattern AS word FROM search_requests WHERE kind = 'term'
), h AS (
  SELECT word, block_id, n, size / mean AS r, len(list_filter(w, lambda x: x = word)) AS f FROM b, q WHERE list_contains(w, word)
), g AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS d FROM h
), s AS (
  SELECT block_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * r))) AS score FROM g GROUP BY block_id
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, block_id))::INTEGER AS place, block_id, score FROM s ORDER BY place LIMIT 10
