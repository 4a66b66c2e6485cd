-- Truncated mean speed of each three consecutive readings per car.
WITH r AS (
  SELECT car_id, speed, epoch_ms,
         row_number() OVER (PARTITION BY car_id ORDER BY epoch_ms, distance) AS k
  FROM car_readings WHERE speed IS NOT NULL
), g AS (
  SELECT car_id, (k - 1) // 3 + 1 AS group_no, count(*) AS n, sum(speed) AS s,
         max(epoch_ms) AS last_epoch_ms
  FROM r GROUP BY ALL
)
SELECT car_id, group_no, (s // 3)::INTEGER AS avg_speed, last_epoch_ms FROM g WHERE n = 3
