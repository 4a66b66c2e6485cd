-- Users of each app by first local day of use, and how many are active so many days later.
WITH a AS (
  SELECT DISTINCT app_key, uid, (epoch_ms(nginx_time_ms + 28800000))::DATE AS day
  FROM page_views WHERE uid IS NOT NULL AND nginx_time_ms IS NOT NULL
), f AS (
  SELECT *, min(day) OVER (PARTITION BY app_key, uid) AS cohort_date FROM a
), c AS (
  SELECT app_key, cohort_date, count(DISTINCT uid) AS cohort_users FROM f GROUP BY ALL
)
SELECT app_key, cohort_date, (day - cohort_date)::INT AS day_no, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users
FROM f JOIN c USING (app_key, cohort_date) GROUP BY ALL
