-- Totals of the ingested trades and the quarantine count.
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
SELECT (SELECT sum(volume)::BIGINT FROM tr) AS total_volume, (SELECT count(*) FROM tr) AS total_rows,
       (SELECT count(*) FROM tp WHERE trade_ts IS NULL) AS quarantined_rows
