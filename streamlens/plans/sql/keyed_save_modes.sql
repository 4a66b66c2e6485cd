-- Table content after create and one matching append.
SELECT key, value FROM kv_rows UNION ALL SELECT key, value FROM kv_changes
