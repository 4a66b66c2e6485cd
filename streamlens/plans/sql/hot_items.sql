-- Top three viewed items per hour window sliding by five minutes.
WITH v AS (
  SELECT item_id, epoch_s - (epoch_s % 300) AS pane
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL
), c AS (
  SELECT item_id, pane - i * 300 AS ws, count(*) AS view_count
  FROM v, range(12) t(i) GROUP BY ALL
)
SELECT make_timestamp(CAST((ws + 3600) * 1000000 AS BIGINT)) AS window_end, rank::INT AS rank, item_id, view_count
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS rank FROM c)
WHERE rank <= 3
