-- Per app, batches of 1,000 views in server-time order.
WITH r AS (
  SELECT app_key, nginx_time_ms, event_id,
         row_number() OVER (PARTITION BY app_key ORDER BY nginx_time_ms, event_id) AS k
  FROM page_views
)
SELECT app_key, (k - 1) // 1000 + 1 AS batch_no, count(*) AS row_count,
       arg_min(event_id, k) AS first_event_id, arg_max(event_id, k) AS last_event_id,
       min(nginx_time_ms) AS first_time_ms, max(nginx_time_ms) AS last_time_ms
FROM r GROUP BY ALL
