-- Lines of every non-empty body, split at CRLF, CR or LF; a final break adds no line.
WITH b AS (
  SELECT block_id, string_split_regex(body, '\r\n|\r|\n') AS parts, regexp_matches(body, '[\r\n]$') AS ends_with_break
  FROM text_blocks WHERE body IS NOT NULL AND body <> ''
), l AS (
  SELECT block_id, CASE WHEN ends_with_break THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM b
)
SELECT block_id, unnest(range(1, len(ls) + 1))::INTEGER AS line_no, unnest(ls) AS line FROM l
