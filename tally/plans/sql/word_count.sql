-- Occurrences of every whitespace token (space, tab, LF, CR, FF separate tokens).
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
GROUP BY word
