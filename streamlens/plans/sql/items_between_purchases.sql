-- Items touched between consecutive purchases of each user.
WITH o AS (
  SELECT *, coalesce(behavior = 'buy', false) AS is_buy,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s NULLS FIRST,
           item_id NULLS FIRST, category_id NULLS FIRST, behavior NULLS FIRST) AS rn
  FROM user_behavior
), s AS (
  SELECT *, coalesce(sum(is_buy::INT) OVER (PARTITION BY user_id ORDER BY rn
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM o
), runs AS (
  SELECT user_id, seg, list(item_id ORDER BY rn) AS items
  FROM s WHERE NOT is_buy GROUP BY user_id, seg
)
SELECT m.user_id, m.epoch_s AS buy_epoch_s, m.item_id AS buy_item_id, r.items,
       len(r.items)::INT AS item_count
FROM s m JOIN runs r ON m.user_id = r.user_id AND m.seg = r.seg
WHERE m.is_buy
