-- Inflow and outflow per code and 10-second window.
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
), p AS (
  SELECT t.code, make_timestamp(CAST((floor(epoch_us(t.trade_ts) / 10000000) * 10) * 1000000 AS BIGINT)) AS window_start, t.seq, t.trade_ts, t.price AS tp,
         t.turnover, q.line_no, q.quote_ts, q.price AS qp
  FROM tr t JOIN qu q ON t.code = q.code
   AND floor(epoch_us(t.trade_ts) / 10000000) = floor(epoch_us(q.quote_ts) / 10000000)
   AND epoch_us(t.trade_ts) - epoch_us(q.quote_ts) BETWEEN 0 AND 3000000
), d AS (
  SELECT *, coalesce(last_value(CASE WHEN tp > qp THEN 1 WHEN tp < qp THEN -1 END IGNORE NULLS)
           OVER (PARTITION BY code, window_start ORDER BY trade_ts, seq, quote_ts, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS dir
  FROM p
)
SELECT code, window_start, min(trade_ts) AS first_trade_ts, max(trade_ts) AS last_trade_ts,
       sum(CASE WHEN dir > 0 THEN coalesce(turnover, 0) ELSE 0 END)::BIGINT AS inflow,
       sum(CASE WHEN dir < 0 THEN coalesce(turnover, 0) ELSE 0 END)::BIGINT AS outflow
FROM d GROUP BY ALL
