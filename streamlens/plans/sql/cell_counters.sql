-- Sum and count of parsed increments per counter cell.
SELECT row_key, family, qualifier, sum(TRY_CAST(value AS BIGINT))::BIGINT AS total,
       count(*) AS increments
FROM cell_mutations
WHERE kind = 'increment' AND regexp_full_match(value, '[+-]?[0-9]+')
  AND TRY_CAST(value AS BIGINT) IS NOT NULL
GROUP BY ALL
