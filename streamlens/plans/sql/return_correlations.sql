-- Correlation of the five-minute returns of each two codes.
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
), t AS (
  SELECT code, trade_ts, first(price ORDER BY idx DESC, seq DESC) AS price
  FROM tr WHERE price > 0 AND function_code IS DISTINCT FROM 'C' GROUP BY ALL
), instants AS (
  SELECT code, day, day + to_seconds(s) AS at
  FROM (SELECT DISTINCT code, trade_ts::DATE AS day FROM t),
       (SELECT unnest(generate_series(34200, 41400, 300) || generate_series(46800, 54000, 300)) AS s)
), p AS (
  SELECT i.code, i.at, CASE WHEN t.trade_ts::DATE = i.day THEN t.price END AS price
  FROM instants i ASOF LEFT JOIN t ON i.code = t.code AND i.at > t.trade_ts
), r AS (
  SELECT n.code, n.at, n.price / o.price - 1 AS ret
  FROM p n JOIN p o ON n.code = o.code AND o.at = n.at - INTERVAL 5 MINUTE
  WHERE n.price IS NOT NULL AND o.price IS NOT NULL
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS tick_count,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.at = b.at AND a.code < b.code
GROUP BY ALL HAVING count(*) >= 2
