-- View counts per item and hour window sliding by five minutes.
WITH v AS (
  SELECT item_id, epoch_s - (epoch_s % 300) AS pane
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL
)
SELECT item_id, make_timestamp(CAST((pane - i * 300) * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((pane - i * 300 + 3600) * 1000000 AS BIGINT)) AS window_end, count(*) AS view_count
FROM v, range(12) t(i) GROUP BY ALL
