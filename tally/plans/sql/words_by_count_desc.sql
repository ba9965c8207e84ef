-- All word counts ranked by count descending, ties by word bytes.
WITH wc AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
  GROUP BY word
)
SELECT row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank, word, n FROM wc
