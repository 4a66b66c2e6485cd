-- Cells left after the puts and deletes, applied in (ts_ms, mutation_id) order.
WITH puts AS (
  SELECT row_key, family, qualifier, value, ts_ms, mutation_id,
         row_number() OVER (PARTITION BY row_key, family, qualifier
                            ORDER BY ts_ms DESC, mutation_id DESC) AS rn
  FROM cell_mutations WHERE kind = 'put'
), last_put AS (SELECT * FROM puts WHERE rn = 1)
SELECT p.row_key, p.family, p.qualifier, p.value, p.ts_ms
FROM last_put p
WHERE NOT EXISTS (
  SELECT 1 FROM cell_mutations d WHERE d.kind = 'delete' AND d.row_key = p.row_key
    AND ((d.family IS NULL) OR (d.family = p.family AND d.qualifier = p.qualifier))
    AND (d.ts_ms > p.ts_ms OR (d.ts_ms = p.ts_ms AND d.mutation_id > p.mutation_id)))
