-- The 100 most frequent words outside the stop list, ties by word bytes.
WITH wc AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
  GROUP BY word
), kept AS (
  SELECT word, n FROM wc
  WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE lower(s.stop_word) = lower(wc.word))
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM kept
ORDER BY n DESC, word
LIMIT 100
