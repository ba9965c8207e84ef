-- Multiset difference of batch-1 and batch-2 loans, both ways.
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
), l1 AS (SELECT loan_id, member_id, copy_id, days FROM loans WHERE batch = 1),
l2 AS (SELECT loan_id, member_id, copy_id, days FROM loans WHERE batch = 2)
SELECT 'missing' AS side, * FROM (SELECT * FROM l1 EXCEPT ALL SELECT * FROM l2)
UNION ALL
SELECT 'unexpected' AS side, * FROM (SELECT * FROM l2 EXCEPT ALL SELECT * FROM l1)
