-- The ten items most often viewed right after each item.
WITH v AS (
  SELECT item_id AS next_item_id, lag(item_id) OVER (PARTITION BY user_id ORDER BY epoch_s, item_id) AS item_id
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL
), s AS (
  SELECT item_id, next_item_id, count(*) AS step_count FROM v WHERE item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY step_count DESC, next_item_id) AS rank,
       next_item_id, step_count
FROM s QUALIFY rank <= 10
