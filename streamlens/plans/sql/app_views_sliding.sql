-- Views per app in one-minute windows sliding by five seconds.
WITH v AS (SELECT app_key, nginx_time_ms - nginx_time_ms % 5000 AS pane FROM page_views)
SELECT app_key, epoch_ms(pane - i * 5000) AS window_start, epoch_ms(pane - i * 5000 + 60000) AS window_end,
       count(*) AS view_count
FROM v, range(12) t(i) GROUP BY ALL
