-- Tokens and distinct words of every file, zeros for files without tokens.
WITH t AS (
  SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks
), f AS (SELECT DISTINCT file_name FROM text_blocks)
SELECT f.file_name, count(t.word)::BIGINT AS tokens, count(DISTINCT t.word)::BIGINT AS distinct_words
FROM f LEFT JOIN t ON t.file_name = f.file_name
GROUP BY f.file_name
