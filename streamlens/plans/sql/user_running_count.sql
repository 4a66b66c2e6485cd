-- Position of every click row in its user's order.
SELECT user_id, item_id, category_id, behavior, epoch_s,
       row_number() OVER (PARTITION BY user_id ORDER BY epoch_s NULLS FIRST,
         item_id NULLS FIRST, category_id NULLS FIRST, behavior NULLS FIRST) AS running_count
FROM user_behavior
