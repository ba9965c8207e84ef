-- Lines, words and characters of every text file; a break at the end of a body adds no line.
WITH b AS (
  SELECT file_name, unnest(string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM text_blocks WHERE body <> ''
)
SELECT file_name, count(*)::BIGINT AS lines, sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+')))::BIGINT AS words,
       sum(length(line))::BIGINT AS chars
FROM b GROUP BY file_name
