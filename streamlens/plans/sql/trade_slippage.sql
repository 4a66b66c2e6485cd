-- What trades cost or gained against the latest quote before each, by code and day.
WITH tp AS (
  SELECT *,
    CASE WHEN regexp_full_match(day, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{8,9}')
         THEN try_strptime(day || ' ' || lpad(time, 9, '0'), '%Y%m%d %H%M%S%g') END AS trade_ts,
    CASE WHEN regexp_full_match(day, '[0-9]{8}')
              AND regexp_full_match(local_time::VARCHAR, '[0-9]{8,9}')
         THEN try_strptime(day || ' ' || lpad(local_time::VARCHAR, 9, '0'), '%Y%m%d %H%M%S%g')
         END AS local_ts
  FROM trades
), tr AS (
  SELECT code, trade_ts, seq, idx, price, volume, turnover, bs_flag, function_code, local_ts
  FROM tp WHERE trade_ts IS NOT NULL
)
, q0 AS (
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
, q AS (
  SELECT code AS q_code, quote_ts, arg_max(price, line_no) AS quote FROM qu GROUP BY ALL
), t AS (
  SELECT *, trade_ts::DATE AS day, CASE bs_flag WHEN 66 THEN 1 ELSE -1 END AS sign FROM tr
  WHERE bs_flag IN (66, 83) AND function_code IS DISTINCT FROM 'C'
), m AS (
  SELECT t.*, CASE WHEN quote_ts::DATE = day THEN quote END AS quote
  FROM t ASOF LEFT JOIN q ON code = q_code AND trade_ts >= quote_ts
)
SELECT code, day, count(*) AS trade_count, count(*) FILTER (quote IS NULL) AS unquoted_count,
       coalesce(sum(volume) FILTER (quote IS NOT NULL), 0) AS volume,
       coalesce(sum(sign * volume * (price - quote)), 0) AS slippage
FROM m GROUP BY ALL
