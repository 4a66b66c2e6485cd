-- Raw trade rows with an unusable day or time, with the reason.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(day, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{8,9}')
         THEN try_strptime(day || ' ' || lpad(time, 9, '0'), '%Y%m%d %H%M%S%g') END AS ts,
    coalesce(regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL, false)
      AS day_ok
  FROM trades
)
SELECT wind_code, code, day, time, seq, idx, price, volume, turnover, bs_flag, function_code,
       ask_order, bid_order, local_time,
       CASE WHEN NOT day_ok THEN 'bad day' ELSE 'bad time' END AS reject_reason
FROM p WHERE ts IS NULL
