-- Basket times that neither a purchase nor a new basket time follows within a day.
WITH b AS (
  SELECT DISTINCT user_id, item_id, epoch_s AS c FROM user_behavior
  WHERE behavior IN ('cart', 'fav') AND epoch_s IS NOT NULL
), last AS (SELECT max(epoch_s) AS latest FROM user_behavior)
SELECT user_id, item_id, make_timestamp(c * 1000000) AS basket_ts, make_timestamp((c + 86400) * 1000000) AS reminder_ts
FROM b, last
WHERE c + 86400 <= latest
  AND NOT EXISTS (SELECT 1 FROM user_behavior u WHERE u.user_id = b.user_id AND u.item_id = b.item_id
                  AND u.behavior = 'buy' AND u.epoch_s BETWEEN c AND c + 86400)
  AND NOT EXISTS (SELECT 1 FROM b n WHERE n.user_id = b.user_id AND n.item_id = b.item_id
                  AND n.c > b.c AND n.c <= b.c + 86400)
