-- Spells of three minutes or more in which a tenth of a source's events failed.
WITH ev0 AS (
  SELECT topic_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM busy_log_messages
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
), m AS (
  SELECT source, epoch(date_trunc('minute', event_ts))::BIGINT // 60 AS minute, count(*) AS n,
         count(*) FILTER (regexp_full_match(content['status'], '[+-]?[0-9]+')
                          AND TRY_CAST(content['status'] AS BIGINT) >= 400) AS failed
  FROM events GROUP BY ALL
), runs AS (
  SELECT *, minute - row_number() OVER (PARTITION BY source ORDER BY minute) AS run FROM m WHERE failed * 10 >= n
)
SELECT source, make_timestamp(min(minute) * 60000000) AS incident_start,
       make_timestamp((max(minute) + 1) * 60000000) AS incident_end,
       sum(n)::BIGINT AS event_count, sum(failed)::BIGINT AS failed_count
FROM runs GROUP BY source, run HAVING count(*) >= 3
