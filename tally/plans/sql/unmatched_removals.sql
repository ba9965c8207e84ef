-- Removal requests naming no accepted batch-1 row of their table.
WITH raw AS (
  SELECT batch, line_no, replace(line, chr(13), '') AS t FROM load_lines WHERE target = 'loans'
), fields AS (
  SELECT batch, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM raw WHERE t <> '' AND len(string_split(t, ',')) = 4
), loans AS (
  SELECT batch, line_no, TRY_CAST(v[1] AS INTEGER) AS loan_id, TRY_CAST(v[2] AS INTEGER) AS member_id,
         TRY_CAST(v[3] AS INTEGER) AS copy_id, TRY_CAST(v[4] AS INTEGER) AS days
  FROM fields
  WHERE list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                          AND TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
), member_raw AS (
  SELECT batch, line_no, replace(line, chr(13), '') AS t FROM load_lines WHERE target = 'members'
), member_fields AS (
  SELECT batch, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM member_raw WHERE t <> '' AND len(string_split(t, ',')) = 4
), members AS (
  SELECT batch, line_no, TRY_CAST(v[1] AS INTEGER) AS member_id, substr(v[2], 1, 128) AS name,
         substr(v[3], 1, 128) AS city, TRY_CAST(v[4] AS INTEGER) AS joined
  FROM member_fields
  WHERE list_bool_and(list_transform([v[1], v[4]], lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                          AND TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
)
SELECT removal_id, target, key_value FROM removals r
WHERE NOT (
  (r.target = 'loans' AND EXISTS (SELECT 1 FROM loans l WHERE l.batch = 1 AND l.loan_id = r.key_value))
  OR (r.target = 'members' AND EXISTS (SELECT 1 FROM members m WHERE m.batch = 1 AND m.member_id = r.key_value)))
