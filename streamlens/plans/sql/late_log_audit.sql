-- Events labelled late when their minute window closed before them.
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
), w AS (
  SELECT topic_partition, msg_offset, event_ts,
         make_timestamp(CAST((floor(epoch_us(event_ts) / 60000000) * 60 + 60) * 1000000 AS BIGINT)) AS window_end,
         max(event_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND
           AS watermark
  FROM events
)
SELECT *, coalesce(window_end - INTERVAL 1 MILLISECOND <= watermark, false) AS is_late FROM w
