-- Space-separated pieces of ten or more characters that end in 'ance', with their place in the block.
WITH t AS (SELECT block_id, regexp_extract_all(body, '[^ \r\n]+') AS ws FROM text_blocks WHERE body IS NOT NULL),
p AS (SELECT block_id, unnest(range(1, len(ws) + 1))::INTEGER AS token_no, unnest(ws) AS word FROM t)
SELECT * FROM p WHERE regexp_full_match(word, '.+ance') AND length(word) >= 10
