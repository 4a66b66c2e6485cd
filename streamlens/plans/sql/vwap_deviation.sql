-- Deviation of bar VWAPs around the cumulative VWAP since the open.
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
), bars AS (
  SELECT code, day, hhmm, volume,
         CASE WHEN volume <> 0 THEN (((2 * (t)::HUGEINT * 10000 + (volume)) // (2 * (volume)))::DOUBLE / 10000)::DECIMAL(24,4) END AS p,
         CASE WHEN cv <> 0 THEN (((2 * (ct)::HUGEINT * 10000 + (cv)) // (2 * (cv)))::DOUBLE / 10000)::DECIMAL(24,4) END AS a,
         sum(CASE WHEN hhmm < '0930' THEN 1 ELSE 0 END)
           OVER (PARTITION BY code ORDER BY day, hhmm ROWS UNBOUNDED PRECEDING) AS seg
  FROM c
), pairs AS (
  SELECT x.code, x.day, x.hhmm, x.a, x.hhmm < '0930' AS pre,
         sum(CASE WHEN y.p IS NOT NULL THEN y.volume END) AS sv,
         sum(CASE WHEN y.p IS NOT NULL THEN y.volume * (y.p - x.a) * (y.p - x.a) END) AS s2
  FROM bars x JOIN bars y ON x.code = y.code AND x.seg = y.seg
   AND (y.day < x.day OR (y.day = x.day AND y.hhmm <= x.hhmm))
  GROUP BY ALL
)
SELECT code, day, hhmm,
       CASE WHEN pre THEN 0::DECIMAL(24,4)
            WHEN sv > 0 AND a IS NOT NULL THEN round(sqrt(s2::DOUBLE / sv), 4)::DECIMAL(24,4)
       END AS deviation
FROM pairs
