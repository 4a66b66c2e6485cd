-- Differences between the cells due from page views and those in the store.
WITH v AS (SELECT DISTINCT ON (event_id) event_id, nginx_time_ms, app_key, event FROM page_views),
due AS (
  SELECT event_id AS row_key, 'T' AS family, unnest(['time', 'app_key', 'name']) AS qualifier,
         unnest([nginx_time_ms::VARCHAR, app_key::VARCHAR, event]) AS value
  FROM v
), both_sides AS (
  SELECT coalesce(d.row_key, s.row_key) AS row_key, coalesce(d.family, s.family) AS family,
         coalesce(d.qualifier, s.qualifier) AS qualifier,
         CASE WHEN s.row_key IS NULL THEN 'missing' WHEN d.row_key IS NULL THEN 'surplus'
              WHEN d.value IS DISTINCT FROM s.value THEN 'different' END AS fault,
         d.value AS expected_value, s.value AS stored_value
  FROM (SELECT * FROM due WHERE value IS NOT NULL) d FULL JOIN stored_cells s
    ON d.row_key = s.row_key AND d.family = s.family AND d.qualifier = s.qualifier
)
SELECT * FROM both_sides WHERE fault IS NOT NULL
