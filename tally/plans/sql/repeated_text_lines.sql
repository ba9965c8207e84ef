-- Non-blank lines found in two or more blocks.
WITH b AS (
  SELECT block_id, string_split_regex(body, '\r\n|\r|\n') AS parts, regexp_matches(body, '[\r\n]$') AS ends_with_break
  FROM text_blocks WHERE body IS NOT NULL AND body <> ''
), l AS (
  SELECT block_id, CASE WHEN ends_with_break THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM b
), lines AS (
  SELECT block_id, unnest(ls) AS line FROM l
)
SELECT line, count(DISTINCT block_id)::BIGINT AS blocks, count(*)::BIGINT AS occurrences
FROM lines
WHERE NOT regexp_full_match(line, '[ \t\f]*')
GROUP BY line
HAVING count(DISTINCT block_id) >= 2
