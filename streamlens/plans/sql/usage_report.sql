-- Views and users per local day, app, channel and version, with subtotals.
WITH v AS (
  SELECT DISTINCT ON (event_id) event_id, app_key, channel, app_version, uid,
         DATE '1970-01-01' + ((nginx_time_ms + 28800000) // 86400000)::INT AS local_date
  FROM page_views
)
SELECT CASE grouping(app_key, channel, app_version) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS level,
       local_date, app_key, channel, app_version, count(*) AS view_count, count(DISTINCT uid) AS user_count
FROM v
GROUP BY GROUPING SETS ((local_date), (local_date, app_key), (local_date, app_key, channel),
                        (local_date, app_key, channel, app_version))
