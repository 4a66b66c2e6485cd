-- Every row of the keyed table.
SELECT key, value FROM kv_rows
