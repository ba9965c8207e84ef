-- Word counts of each text file.
SELECT file_name, word, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_blocks)
GROUP BY file_name, word
