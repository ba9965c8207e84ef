-- Declared columns of every catalog table; a later line for the same name replaces an earlier one.
WITH c AS (
  SELECT line_no, trim(split_part(line, '(', 1)) AS table_name, regexp_extract(line, '\(([^()]*)\)', 1) AS body
  FROM catalog_lines
), latest AS (
  SELECT * FROM c QUALIFY line_no = max(line_no) OVER (PARTITION BY table_name)
), cols AS (
  SELECT table_name, unnest(range(1, len(string_split(body, ',')) + 1))::INTEGER AS position,
         unnest(string_split(body, ',')) AS piece
  FROM latest
), p AS (SELECT table_name, position, string_split(trim(piece), ' ') AS parts FROM cols)
SELECT table_name, position, parts[1] AS column_name, lower(parts[2]) AS col_type,
       coalesce(lower(parts[3]) = 'pk', false) AS primary_key
FROM p
