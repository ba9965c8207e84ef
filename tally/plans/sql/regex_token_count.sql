-- Tokens split at spaces (and CR, LF) wholly matching '.+ance'.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \r\n]+')) AS word FROM text_blocks)
WHERE regexp_full_match(word, '.+ance')
GROUP BY word
