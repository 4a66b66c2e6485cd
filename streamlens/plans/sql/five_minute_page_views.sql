-- Views per five-minute window over all apps.
SELECT epoch_ms(nginx_time_ms - nginx_time_ms % 300000) AS window_start,
       epoch_ms(nginx_time_ms - nginx_time_ms % 300000 + 300000) AS window_end, count(*) AS view_count
FROM page_views GROUP BY ALL
