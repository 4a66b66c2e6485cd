-- A cleared copy of the keyed table: no rows.
SELECT key, value FROM kv_rows WHERE false
