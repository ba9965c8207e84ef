-- Which values every loan had from when to when, over all deliveries and removals.
WITH raw AS (
  SELECT line_id, arrived_at, list_transform(string_split(replace(line, chr(13), ''), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM load_lines WHERE target = 'loans' AND replace(line, chr(13), '') <> ''
), typed AS (
  SELECT *, list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS i FROM raw WHERE len(v) = 4
), e AS (
  SELECT i[1] AS loan_id, arrived_at AS t, false AS removed, line_id, i[2:] AS state FROM typed WHERE len(list_filter(i, lambda x: x IS NULL)) = 0
  UNION ALL SELECT key_value, requested_at, true, NULL, NULL FROM removals WHERE target = 'loans'
), d AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY loan_id, t ORDER BY removed DESC, line_id DESC) = 1
), c AS (
  SELECT * FROM d QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY loan_id ORDER BY t)
), p AS (
  SELECT *, lead(t) OVER (PARTITION BY loan_id ORDER BY t) AS ends FROM c
)
SELECT loan_id, state[1] AS member_id, state[2] AS copy_id, state[3] AS days, t AT TIME ZONE 'UTC' AS valid_from, ends AT TIME ZONE 'UTC' AS valid_to
FROM p WHERE state IS NOT NULL
