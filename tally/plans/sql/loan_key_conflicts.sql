-- Batch-1 loan ids whose accepted rows disagree: rows holding the id and distinct rows among them.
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
)
SELECT loan_id, count(*)::BIGINT AS rows, count(DISTINCT (member_id, copy_id, days))::BIGINT AS variants
FROM loans WHERE batch = 1
GROUP BY loan_id
HAVING count(DISTINCT (member_id, copy_id, days)) > 1
