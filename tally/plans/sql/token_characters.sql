-- Every code point of every whitespace token, with token and character positions.
WITH t AS (SELECT block_id, regexp_extract_all(body, '[^ \t\n\r\f]+') AS ws FROM text_blocks WHERE body IS NOT NULL),
tok AS (SELECT block_id, unnest(range(1, len(ws) + 1))::INTEGER AS token_no, unnest(ws) AS word FROM t),
c AS (SELECT block_id, token_no, regexp_extract_all(word, '.') AS cs FROM tok)
SELECT block_id, token_no, unnest(range(1, len(cs) + 1))::INTEGER AS char_no, unnest(cs) AS ch FROM c
