-- First row of each user with each item.
SELECT user_id, item_id, category_id, behavior, epoch_s FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s NULLS FIRST,
           category_id NULLS FIRST, behavior NULLS FIRST) AS rn
  FROM user_behavior) WHERE rn = 1
