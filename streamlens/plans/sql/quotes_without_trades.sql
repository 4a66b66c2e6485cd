-- Quotes whose code and 3-second window hold no trade.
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
), q0 AS (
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
SELECT q.code, make_timestamp(CAST((floor(epoch_us(q.quote_ts) / 3000000) * 3) * 1000000 AS BIGINT)) AS window_start, q.line_no, q.quote_ts, q.price
FROM qu q WHERE NOT EXISTS (SELECT 1 FROM tr t WHERE q.code = t.code
  AND floor(epoch_us(t.trade_ts) / 3000000) = floor(epoch_us(q.quote_ts) / 3000000))
