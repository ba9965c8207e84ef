-- Tokens split at spaces (and always CR, LF) with their 1-based position.
WITH t AS (SELECT block_id, regexp_extract_all(body, '[^ \r\n]+') AS ws FROM text_blocks WHERE body IS NOT NULL)
SELECT block_id, unnest(range(1, len(ws) + 1))::INTEGER AS token_no, unnest(ws) AS word FROM t
