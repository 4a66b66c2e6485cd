-- Family-T cells of each distinct page-view event.
WITH v AS (SELECT DISTINCT ON (event_id) event_id, nginx_time_ms, app_key, event FROM page_views)
SELECT event_id AS row_key, 'T' AS family, 'time' AS qualifier, 'bigint' AS value_type,
       nginx_time_ms::VARCHAR AS value FROM v WHERE nginx_time_ms IS NOT NULL
UNION ALL
SELECT event_id, 'T', 'app_key', 'bigint', app_key::VARCHAR FROM v WHERE app_key IS NOT NULL
UNION ALL
SELECT event_id, 'T', 'name', 'string', event FROM v WHERE event IS NOT NULL
