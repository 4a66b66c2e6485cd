-- Changes an insert rejects: key already present or not the key's first change.
WITH first AS (SELECT key, min(change_seq) AS s FROM kv_changes GROUP BY key)
SELECT c.change_seq, c.key, c.value,
       CASE WHEN c.key IN (SELECT key FROM kv_rows) THEN 'key exists' ELSE 'duplicate key' END AS reason
FROM kv_changes c JOIN first f ON c.key = f.key
WHERE c.key IN (SELECT key FROM kv_rows) OR c.change_seq <> f.s
