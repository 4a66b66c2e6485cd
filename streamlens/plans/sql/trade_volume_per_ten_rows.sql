-- Volume of every ten consecutive trades in arrival order.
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
  SELECT idx, volume, row_number() OVER (ORDER BY idx, seq) AS k FROM tr
), g AS (
  SELECT (k - 1) // 10 + 1 AS group_no, count(*) AS n, sum(volume)::BIGINT AS volume,
         min(idx) AS first_idx, max(idx) AS last_idx
  FROM r GROUP BY ALL
)
SELECT group_no, volume, first_idx, last_idx FROM g WHERE n = 10
