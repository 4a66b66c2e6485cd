-- Requests, errors and response-time percentiles of each url and hour.
WITH ev0 AS (
  SELECT topic_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM log_messages
), ev1 AS (
  SELECT *, json_extract_string(j, '$.dateTime') AS dtt FROM ev0
), ev AS (
  SELECT topic_partition, msg_offset, msg_ts, json_extract_string(j, '$.level') AS level,
    CASE WHEN regexp_full_match(dtt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(dtt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN dtt
                            ELSE dtt || 'Z' END AS TIMESTAMPTZ) END AS event_tz,
    json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.tag') AS tag,
    CASE WHEN json_type(j, '$.content') = 'OBJECT'
         THEN map_from_entries(list_transform(json_keys(j, '$.content'),
                lambda k: {'k': k, 'v': json_extract_string(json_extract(j, '$.content'), '/' || k)}))
         ELSE MAP {}::MAP(VARCHAR, VARCHAR) END AS content
  FROM ev1
), events AS (
  SELECT topic_partition, msg_offset, msg_ts, level, timezone('UTC', event_tz) AS event_ts,
         source, tag, content
  FROM ev WHERE event_tz IS NOT NULL
)
, r AS (
  SELECT coalesce(content['url'], 'undefined') AS url, date_trunc('hour', event_ts) AS hour_start,
         regexp_full_match(content['status'], '[+-]?[0-9]+') AND try_cast(content['status'] AS BIGINT) >= 400 AS failed,
         CASE WHEN isfinite(try_cast(content['rt'] AS DOUBLE)) THEN try_cast(content['rt'] AS DOUBLE) END AS rt
  FROM events
)
SELECT url, hour_start, count(*) AS request_count, count(*) FILTER (failed) AS error_count, count(rt) AS timed_count,
       quantile_disc(rt, 0.5) AS p50, quantile_disc(rt, 0.95) AS p95, quantile_disc(rt, 0.99) AS p99
FROM r GROUP BY ALL
