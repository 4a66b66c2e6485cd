-- Views per app per UTC+08:00 calendar day.
WITH d AS (SELECT app_key, (nginx_time_ms + 28800000) // 86400000 AS dn FROM page_views)
SELECT app_key, DATE '1970-01-01' + dn::INTEGER AS local_date,
       epoch_ms(dn * 86400000 - 28800000) AS window_start,
       epoch_ms(dn * 86400000 + 86400000 - 28800000) AS window_end, count(*) AS view_count
FROM d GROUP BY ALL
