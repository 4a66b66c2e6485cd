-- Keyed table after inserting the changes, first write per key winning.
SELECT key, value FROM kv_rows
UNION ALL
SELECT key, arg_min_null(value, change_seq) AS value FROM kv_changes
WHERE key NOT IN (SELECT key FROM kv_rows) GROUP BY key
