-- Day-to-date turnover per code at every five-minute tick.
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
), d AS (
  SELECT code, trade_ts::DATE AS day, trade_ts, coalesce(turnover, 0) AS turnover FROM tr
), span AS (
  SELECT code, day, min(trade_ts) AS lo, max(trade_ts) AS hi FROM d GROUP BY ALL
), ticks AS (
  SELECT code, day, unnest(generate_series(
      make_timestamp(CAST((floor(epoch_us(lo) / 300000000) * 300 + 300) * 1000000 AS BIGINT)),
      make_timestamp(CAST((floor(epoch_us(hi) / 300000000) * 300 + 300) * 1000000 AS BIGINT)), INTERVAL 5 MINUTE)) AS tick
  FROM span
)
SELECT k.code, k.day, k.tick, coalesce(sum(d.turnover), 0)::BIGINT AS turnover,
       count(d.trade_ts) AS trade_count
FROM ticks k LEFT JOIN d ON d.code = k.code AND d.day = k.day AND d.trade_ts < k.tick
GROUP BY ALL
