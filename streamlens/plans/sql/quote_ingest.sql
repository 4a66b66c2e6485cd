-- Valid quote lines.
WITH q0 AS (
  SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM quote_lines
), q1 AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS code,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND regexp_full_match(f[3], '[0-9]{8,9}')
         THEN try_strptime(f[2] || ' ' || lpad(f[3], 9, '0'), '%Y%m%d %H%M%S%g') END AS quote_ts,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS price
  FROM q0 WHERE len(f) >= 4
), qu AS (
  SELECT line_no, code, quote_ts, price FROM q1
  WHERE code IS NOT NULL AND quote_ts IS NOT NULL AND price IS NOT NULL
)
SELECT * FROM qu
