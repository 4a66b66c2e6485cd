-- Each change with the keyed table's current value.
SELECT c.change_seq, c.key, c.value, t.value AS current_value, t.key IS NOT NULL AS found
FROM kv_changes c LEFT JOIN kv_rows t ON c.key = t.key
