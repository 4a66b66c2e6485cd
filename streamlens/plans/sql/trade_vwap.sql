-- VWAP per code over 15-second arrival-clock windows.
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
), w AS (
  SELECT code, make_timestamp(CAST((floor(epoch_us(local_ts) / 15000000) * 15) * 1000000 AS BIGINT)) AS window_start, sum(turnover)::BIGINT AS turnover,
         sum(volume)::BIGINT AS volume
  FROM tr WHERE local_ts IS NOT NULL AND turnover IS NOT NULL GROUP BY ALL
)
SELECT code, window_start, window_start + INTERVAL 15 SECOND AS window_end, turnover, volume,
       CASE WHEN volume <> 0 THEN (((2 * (turnover)::HUGEINT * 100 + (volume)) // (2 * (volume)))::DOUBLE / 100)::DECIMAL(20,2) END AS vwap
FROM w
