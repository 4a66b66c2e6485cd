-- Quote lines that cannot be parsed, with the reason.
WITH q0 AS (
  SELECT line_no, line, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM quote_lines
), q1 AS (
  SELECT line_no, line, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS code,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND regexp_full_match(f[3], '[0-9]{8,9}')
         THEN try_strptime(f[2] || ' ' || lpad(f[3], 9, '0'), '%Y%m%d %H%M%S%g') END AS ts,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS price
  FROM q0
)
SELECT line_no, line,
       CASE WHEN n < 4 THEN 'too few fields' WHEN code IS NULL THEN 'bad code'
            WHEN ts IS NULL THEN 'bad day or time' ELSE 'bad price' END AS reject_reason
FROM q1 WHERE n < 4 OR code IS NULL OR ts IS NULL OR price IS NULL
