-- Every value that each key has had, with the time it held.
WITH f AS (
  SELECT key, value, NULL AS seq, NULL::TIMESTAMP AS valid_from FROM kv_rows
  UNION ALL SELECT key, value, change_seq, timezone('UTC', change_ts::TIMESTAMPTZ) FROM kv_changes
), o AS (
  SELECT *, row_number() OVER w AS place, lag(value) OVER w AS was FROM f
  WINDOW w AS (PARTITION BY key ORDER BY seq NULLS FIRST)
)
SELECT key, row_number() OVER w AS version_no, value, valid_from, lead(valid_from) OVER w AS valid_to
FROM o WHERE place = 1 OR value IS DISTINCT FROM was
WINDOW w AS (PARTITION BY key ORDER BY seq NULLS FIRST)
