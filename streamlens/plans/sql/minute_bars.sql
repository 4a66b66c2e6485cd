-- One-minute bars with minute and day-to-date VWAP.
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
), b AS (
  SELECT code, trade_ts::DATE AS day, strftime(trade_ts, '%H%M') AS hhmm,
         sum(volume)::BIGINT AS volume, sum(turnover) AS t
  FROM tr WHERE turnover IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, sum(t) OVER (PARTITION BY code, day ORDER BY hhmm) AS ct,
            sum(volume) OVER (PARTITION BY code, day ORDER BY hhmm) AS cv
  FROM b
)
SELECT code, day, hhmm, volume,
       CASE WHEN volume <> 0 THEN (((2 * (t)::HUGEINT * 10000 + (volume)) // (2 * (volume)))::DOUBLE / 10000)::DECIMAL(24,4) END AS vwap,
       CASE WHEN cv <> 0 THEN (((2 * (ct)::HUGEINT * 10000 + (cv)) // (2 * (cv)))::DOUBLE / 10000)::DECIMAL(24,4) END AS cumulative_vwap
FROM c
