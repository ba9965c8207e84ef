-- Latest batch-1 loan per id, minus removals, upserted with the latest batch-2 loan per id.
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
), first AS (
  SELECT loan_id, arg_max(struct_pack(member_id, copy_id, days), line_no) AS r FROM loans WHERE batch = 1 GROUP BY loan_id
), second AS (
  SELECT loan_id, arg_max(struct_pack(member_id, copy_id, days), line_no) AS r FROM loans WHERE batch = 2 GROUP BY loan_id
), kept AS (
  SELECT * FROM first
  WHERE NOT EXISTS (SELECT 1 FROM removals x WHERE x.target = 'loans' AND x.key_value = first.loan_id)
    AND NOT EXISTS (SELECT 1 FROM second s WHERE s.loan_id = first.loan_id)
)
SELECT loan_id, r.member_id AS member_id, r.copy_id AS copy_id, r.days AS days FROM kept
UNION ALL
SELECT loan_id, r.member_id, r.copy_id, r.days FROM second
