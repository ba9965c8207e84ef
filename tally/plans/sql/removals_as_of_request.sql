-- Per removal request, the newest accepted line of its key that had arrived by then.
WITH raw AS (
  SELECT target, line_id, arrived_at, line,
         list_transform(string_split(replace(line, chr(13), ''), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v
  FROM load_lines WHERE replace(line, chr(13), '') <> ''
), typed AS (
  SELECT *, list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS i FROM raw WHERE len(v) = 4
), ok AS (
  SELECT target, line_id, arrived_at, line, i[1] AS k FROM typed
  WHERE i[1] IS NOT NULL AND i[4] IS NOT NULL AND (target IN ('members', 'copies') OR target = 'loans' AND i[2] IS NOT NULL AND i[3] IS NOT NULL)
)
SELECT removal_id, r.target, key_value, line_id, arrived_at AT TIME ZONE 'UTC' AS arrived_at, line
FROM removals r LEFT JOIN ok ON ok.target = r.target AND k = key_value AND arrived_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY removal_id ORDER BY arrived_at DESC NULLS LAST, line_id DESC) = 1
