-- Every saved search: tokens split at its delimiters (and CR, LF), matched exactly or wholly by pattern.
WITH r AS (
  SELECT request_id, kind, pattern,
         CASE WHEN delimiters IS NOT NULL THEN delimiters
              WHEN kind = 'term' THEN ' ' || chr(9) || chr(12)
              ELSE ' ' END || chr(13) || chr(10) AS d
  FROM search_requests
), rc AS (
  SELECT request_id, kind, pattern,
         '[^' || regexp_replace(d, '([\\\]\[^-])', '\\\1', 'g') || ']+' AS token_pattern
  FROM r
), tok AS (
  SELECT rc.request_id, rc.kind, rc.pattern, unnest(regexp_extract_all(b.body, rc.token_pattern)) AS word
  FROM rc JOIN text_blocks b ON b.body IS NOT NULL
)
SELECT request_id, word, count(*)::BIGINT AS n
FROM tok
WHERE (kind = 'term' AND word = pattern) OR (kind = 'regex' AND regexp_full_match(word, pattern))
GROUP BY request_id, word
