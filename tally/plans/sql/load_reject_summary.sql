-- Lines per export file and reason the loader skips ('blank') or rejects ('field_count', 'bad_int').
-- Column counts and integer positions follow the catalog: members (int, string, string, int),
-- copies (int, string, string, int), loans (4 x int), visits (int, int).
WITH raw AS (
  SELECT file_name, target, replace(line, chr(13), '') AS t FROM load_lines
), f AS (
  SELECT file_name, target, t, string_split(t, ',') AS fs,
         CASE target WHEN 'visits' THEN 2 ELSE 4 END AS ncols
  FROM raw
), c AS (
  SELECT file_name,
         CASE
           WHEN t = '' THEN 'blank'
           WHEN len(fs) <> ncols THEN 'field_count'
           WHEN NOT list_bool_and(list_transform(
                  CASE target WHEN 'loans' THEN fs WHEN 'visits' THEN fs ELSE [fs[1], fs[4]] END,
                  lambda x: regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
                       AND TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT)
                           BETWEEN -2147483648 AND 2147483647)) THEN 'bad_int'
         END AS reason
  FROM f
)
SELECT file_name, reason, count(*)::BIGINT AS lines FROM c WHERE reason IS NOT NULL GROUP BY file_name, reason
