-- Occurrences of the token 'the'.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
WHERE word = 'the'
GROUP BY word
