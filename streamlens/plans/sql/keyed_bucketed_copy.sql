-- The keyed table read back from its bucketed copy.
SELECT key, value FROM kv_rows
