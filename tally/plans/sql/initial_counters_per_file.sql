-- Per file: distinct words starting with each vowel (either case) and all distinct words.
WITH t AS (
  SELECT DISTINCT file_name, word
  FROM (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
), f AS (SELECT DISTINCT file_name FROM text_blocks),
agg AS (
  SELECT f.file_name,
         count(t.word) FILTER (WHERE substr(t.word, 1, 1) IN ('a', 'A'))::BIGINT AS "A",
         count(t.word) FILTER (WHERE substr(t.word, 1, 1) IN ('e', 'E'))::BIGINT AS "E",
         count(t.word) FILTER (WHERE substr(t.word, 1, 1) IN ('i', 'I'))::BIGINT AS "I",
         count(t.word) FILTER (WHERE substr(t.word, 1, 1) IN ('o', 'O'))::BIGINT AS "O",
         count(t.word) FILTER (WHERE substr(t.word, 1, 1) IN ('u', 'U'))::BIGINT AS "U",
         count(t.word)::BIGINT AS "ALL"
  FROM f LEFT JOIN t ON t.file_name = f.file_name
  GROUP BY f.file_name
)
SELECT file_name, counter, n
FROM (UNPIVOT agg ON "A", "E", "I", "O", "U", "ALL" INTO NAME counter VALUE n)
