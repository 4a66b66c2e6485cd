-- Running minute volume after every tenth trade.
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
), r AS (
  SELECT code, make_timestamp(CAST((floor(epoch_us(trade_ts) / 60000000) * 60) * 1000000 AS BIGINT)) AS window_start,
         row_number() OVER w AS k, sum(volume) OVER w AS v
  FROM tr WINDOW w AS (PARTITION BY code, make_timestamp(CAST((floor(epoch_us(trade_ts) / 60000000) * 60) * 1000000 AS BIGINT)) ORDER BY idx, seq
                       ROWS UNBOUNDED PRECEDING)
)
SELECT code, window_start, k, v::BIGINT AS volume FROM r WHERE k % 10 = 0
