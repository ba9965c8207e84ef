-- Word counts with the bucket of the word's first character.
WITH wc AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
  GROUP BY word
)
SELECT CAST(CASE
         WHEN substr(word, 1, 1) IN ('a', 'A') THEN 0
         WHEN substr(word, 1, 1) IN ('e', 'E') THEN 1
         WHEN substr(word, 1, 1) IN ('i', 'I') THEN 2
         WHEN substr(word, 1, 1) IN ('o', 'O') THEN 3
         WHEN substr(word, 1, 1) IN ('u', 'U') THEN 4
         ELSE 5 END AS INTEGER) AS bucket,
       word, n
FROM wc
