-- Typed readings of the raw car feed.
WITH s AS (
  SELECT line_no, list_transform(string_split(regexp_extract(regexp_replace(line, '^\s+|\s+$', '', 'g'),
         '^\((.*)\)$', 1, 's'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM car_lines
), t AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INT) END AS car_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END AS speed,
    CASE WHEN regexp_full_match(f[3], '[-+0-9.eE]+') AND isfinite(try_cast(f[3] AS DOUBLE))
         THEN try_cast(f[3] AS DOUBLE) END AS distance,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS epoch_ms
  FROM s WHERE len(f) >= 4
)
SELECT * FROM t WHERE car_id IS NOT NULL AND speed IS NOT NULL AND distance IS NOT NULL AND epoch_ms IS NOT NULL
