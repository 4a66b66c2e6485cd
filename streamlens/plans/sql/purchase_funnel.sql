-- Users per category who viewed, then put in the basket, then bought.
WITH b AS (
  SELECT * FROM user_behavior WHERE category_id IS NOT NULL AND epoch_s IS NOT NULL
), v AS (
  SELECT category_id, user_id, min(epoch_s) AS viewed FROM b WHERE behavior = 'pv' GROUP BY ALL
), k AS (
  SELECT category_id, user_id, min(epoch_s) AS basket FROM b JOIN v USING (category_id, user_id)
  WHERE behavior IN ('cart', 'fav') AND epoch_s >= viewed GROUP BY ALL
), p AS (
  SELECT DISTINCT category_id, user_id, 1 AS bought FROM b JOIN k USING (category_id, user_id)
  WHERE behavior = 'buy' AND epoch_s >= basket
)
SELECT category_id, count(*) AS viewers, count(basket) AS basket_users, count(bought) AS buyers
FROM v LEFT JOIN k USING (category_id, user_id) LEFT JOIN p USING (category_id, user_id) GROUP BY category_id
