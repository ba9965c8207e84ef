-- Lines holding the token 'the', with the number of such tokens.
WITH b AS (
  SELECT block_id, string_split_regex(body, '\r\n|\r|\n') AS parts, regexp_matches(body, '[\r\n]$') AS ends_with_break
  FROM text_blocks WHERE body IS NOT NULL AND body <> ''
), l AS (
  SELECT block_id, CASE WHEN ends_with_break THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM b
), lines AS (
  SELECT block_id, unnest(range(1, len(ls) + 1))::INTEGER AS line_no, unnest(ls) AS line FROM l
)
SELECT block_id, line_no, line,
       len(list_filter(regexp_extract_all(line, '[^ \t\n\r\f]+'), lambda x: x = 'the'))::BIGINT AS hits
FROM lines
WHERE len(list_filter(regexp_extract_all(line, '[^ \t\n\r\f]+'), lambda x: x = 'the')) > 0
