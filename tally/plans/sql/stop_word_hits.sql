-- Word counts of the words some stop word equals ignoring case.
WITH wc AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
  GROUP BY word
)
SELECT word, n FROM wc
WHERE EXISTS (SELECT 1 FROM stop_words s WHERE lower(s.stop_word) = lower(wc.word))
