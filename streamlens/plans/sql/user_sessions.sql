-- Six-second-gap sessions per user with a running row count.
WITH t AS (SELECT user_id, epoch_s FROM user_behavior WHERE epoch_s IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 6
                 THEN 0 ELSE 1 END AS new_s FROM t
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY epoch_s, new_s DESC
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), a AS (
  SELECT user_id, sid, min(epoch_s) AS f, max(epoch_s) AS l, count(*) AS n FROM s GROUP BY ALL
)
SELECT user_id, make_timestamp(CAST((f) * 1000000 AS BIGINT)) AS session_start, make_timestamp(CAST((l + 6) * 1000000 AS BIGINT)) AS session_end,
       make_timestamp(CAST((f) * 1000000 AS BIGINT)) AS first_ts, make_timestamp(CAST((l) * 1000000 AS BIGINT)) AS last_ts, n AS row_count,
       (sum(n) OVER (PARTITION BY user_id ORDER BY sid))::BIGINT AS cumulative_count
FROM a
