-- Distinct words and token occurrences of the six first-character buckets.
WITH wc AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
  GROUP BY word
), b AS (
  SELECT CASE
           WHEN substr(word, 1, 1) IN ('a', 'A') THEN 0
           WHEN substr(word, 1, 1) IN ('e', 'E') THEN 1
           WHEN substr(word, 1, 1) IN ('i', 'I') THEN 2
           WHEN substr(word, 1, 1) IN ('o', 'O') THEN 3
           WHEN substr(word, 1, 1) IN ('u', 'U') THEN 4
           ELSE 5 END AS bucket, n
  FROM wc
), buckets AS (SELECT unnest(range(0, 6)) AS bucket)
SELECT CAST(buckets.bucket AS INTEGER) AS bucket, count(b.n)::BIGINT AS words,
       coalesce(sum(b.n), 0)::BIGINT AS tokens
FROM buckets LEFT JOIN b ON b.bucket = buckets.bucket
GROUP BY buckets.bucket
