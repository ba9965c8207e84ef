-- For every word and file, the blocks that hold the word.
WITH t AS (SELECT file_name, block_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
SELECT word, file_name, list_sort(list(DISTINCT block_id)) AS block_ids FROM t GROUP BY word, file_name
