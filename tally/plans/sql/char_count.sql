-- Occurrences of every code point inside tokens.
SELECT ch, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]')) AS ch FROM text_blocks)
GROUP BY ch
