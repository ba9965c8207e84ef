-- Accepted batch-1 loans whose member or copy no accepted row has.
WITH raw AS (
  SELECT target, string_split(replace(line, chr(13), ''), ',') AS f FROM load_lines WHERE batch = 1 AND replace(line, chr(13), '') <> ''
), fields AS (
  SELECT target, list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v FROM raw
), numbers AS (
  SELECT target, v, list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS n FROM fields
), loans AS (
  SELECT n[1] AS loan_id, n[2] AS member_id, n[3] AS copy_id, n[4] AS days FROM numbers
  WHERE target = 'loans' AND len(v) = 4 AND n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[3] IS NOT NULL AND n[4] IS NOT NULL
), members AS (
  SELECT n[1] AS member_id, substr(v[3], 1, 128) AS city FROM numbers
  WHERE target = 'members' AND len(v) = 4 AND n[1] IS NOT NULL AND n[4] IS NOT NULL
), copies AS (
  SELECT n[1] AS copy_id FROM numbers WHERE target = 'copies' AND len(v) = 4 AND n[1] IS NOT NULL AND n[4] IS NOT NULL
)
SELECT * FROM (
  SELECT loan_id, member_id, copy_id, member_id NOT IN (SELECT member_id FROM members) AS no_member,
         copy_id NOT IN (SELECT copy_id FROM copies) AS no_copy
  FROM loans)
WHERE no_member OR no_copy
