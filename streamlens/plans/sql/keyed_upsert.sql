-- Keyed table after upserting the changes, last write per key winning.
WITH last AS (
  SELECT key, arg_max_null(value, change_seq) AS value FROM kv_changes GROUP BY key
)
SELECT coalesce(l.key, t.key) AS key, CASE WHEN l.key IS NOT NULL THEN l.value ELSE t.value END AS value
FROM kv_rows t FULL JOIN last l ON t.key = l.key
