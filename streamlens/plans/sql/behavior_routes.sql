-- Click rows tagged with their route.
SELECT CASE WHEN behavior = 'pv' THEN 'view'
            WHEN behavior IN ('cart', 'fav') THEN 'basket'
            ELSE 'buy' END AS route,
       user_id, item_id, category_id, behavior, epoch_s
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
