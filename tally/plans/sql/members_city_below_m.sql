-- Batch-1 members whose city sorts below 'M' by bytes.
WITH raw AS (
  SELECT batch, line_no, replace(line, chr(13), '') AS t FROM load_lines WHERE target = 'members'
), fields AS (
  SELECT batch, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM raw WHERE t <> '' AND len(string_split(t, ',')) = 4
), members AS (
  SELECT batch, line_no, TRY_CAST(v[1] AS INTEGER) AS member_id, substr(v[2], 1, 128) AS name,
         substr(v[3], 1, 128) AS city, TRY_CAST(v[4] AS INTEGER) AS joined
  FROM fields
  WHERE list_bool_and(list_transform([v[1], v[4]], lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                          AND TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
)
SELECT member_id, name, city, joined FROM members WHERE batch = 1 AND city < 'M'
