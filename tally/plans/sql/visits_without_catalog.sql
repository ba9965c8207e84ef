-- Batch-1 visits lines with exactly two 32-bit integers.
WITH raw AS (
  SELECT string_split(replace(line, chr(13), ''), ',') AS f FROM load_lines WHERE batch = 1 AND target = 'visits'
), fields AS (
  SELECT list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v FROM raw WHERE len(f) = 2
)
SELECT TRY_CAST(v[1] AS INTEGER) AS c0, TRY_CAST(v[2] AS INTEGER) AS c1 FROM fields
WHERE regexp_full_match(v[1], '[+-]?[0-9]+') AND regexp_full_match(v[2], '[+-]?[0-9]+')
  AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL AND TRY_CAST(v[2] AS INTEGER) IS NOT NULL
