-- Every page view in both the archive and the cells branch.
SELECT 'archive' AS branch, event_id, app_key, nginx_time_ms FROM page_views
UNION ALL
SELECT 'cells', event_id, app_key, nginx_time_ms FROM page_views
