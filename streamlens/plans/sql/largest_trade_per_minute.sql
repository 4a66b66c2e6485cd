-- The largest trade of each code and minute, earliest arrival on ties.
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
SELECT code, minute_start, seq, idx, trade_ts, price, volume FROM (
  SELECT *, make_timestamp(CAST((floor(epoch_us(trade_ts) / 60000000) * 60) * 1000000 AS BIGINT)) AS minute_start,
         row_number() OVER (PARTITION BY code, make_timestamp(CAST((floor(epoch_us(trade_ts) / 60000000) * 60) * 1000000 AS BIGINT))
                            ORDER BY volume DESC, idx, seq) AS rn
  FROM tr) WHERE rn = 1
