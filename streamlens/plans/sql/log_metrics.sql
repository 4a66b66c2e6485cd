-- The rule-driven log job's period metrics.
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
), rd AS (
  SELECT version, timezone('UTC', fetched_at) AS fetched_at, body,
    CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(body, '$.data[*]'),
                    lambda x: json_type(x) = 'OBJECT'
                              AND coalesce(json_type(x, '$.id') IN ('BIGINT', 'UBIGINT'), false))), true)
         THEN true ELSE false END AS ok
  FROM rule_docs
), vv AS (
  SELECT version, fetched_at AS valid_from, lead(fetched_at) OVER (ORDER BY version) AS valid_to, body
  FROM rd WHERE ok
), rules AS (
  SELECT version, valid_from, valid_to, (r->>'id')::INT AS rule_id,
    CASE WHEN json_type(r, '$.groupby') = 'ARRAY' THEN json_extract_string(r, '$.groupby[*]')
         ELSE []::VARCHAR[] END AS groupby,
    CASE WHEN json_type(r, '$.filters') = 'ARRAY'
         THEN list_transform(json_extract(r, '$.filters[*]'),
                lambda f: {'name': f->>'name', 'operation': f->>'operation', 'value': f->>'value'})
         ELSE []::STRUCT(name VARCHAR, operation VARCHAR, value VARCHAR)[] END AS filters,
    CASE WHEN json_type(r, '$.periods') = 'ARRAY' THEN json_extract(r, '$.periods[*]')::BIGINT[]
         ELSE [60]::BIGINT[] END AS periods
  FROM vv, unnest(json_extract(body, '$.data[*]')) AS t(r)
), paired AS (
  SELECT e.*, r.version, r.rule_id, r.groupby, r.filters, r.periods
  FROM events e JOIN rules r
    ON e.msg_ts >= r.valid_from AND (r.valid_to IS NULL OR e.msg_ts < r.valid_to)
), app AS (
  SELECT *, list_filter(filters, lambda f: contains(map_keys(content), f.name)) AS a FROM paired
), passed AS (
  SELECT *, list_transform(groupby, lambda g: coalesce(content[g], 'undefined')) AS dims
  FROM app WHERE CASE WHEN len(a) = 0 THEN true ELSE coalesce(CASE a[-1].operation
        WHEN '>' THEN TRY_CAST(content[a[-1].name] AS DOUBLE) > TRY_CAST(a[-1].value AS DOUBLE)
        WHEN '<' THEN TRY_CAST(content[a[-1].name] AS DOUBLE) < TRY_CAST(a[-1].value AS DOUBLE)
        WHEN '>=' THEN TRY_CAST(content[a[-1].name] AS DOUBLE) >= TRY_CAST(a[-1].value AS DOUBLE)
        WHEN '<=' THEN TRY_CAST(content[a[-1].name] AS DOUBLE) <= TRY_CAST(a[-1].value AS DOUBLE)
        WHEN '=' THEN content[a[-1].name] = a[-1].value
        WHEN '!=' THEN content[a[-1].name] <> a[-1].value
        ELSE false END, false) END
), matches AS (
  SELECT topic_partition, msg_offset, version, rule_id, event_ts,
         date_trunc('minute', event_ts) AS minute, dims,
         sha1(rule_id::VARCHAR || array_to_string(dims, '')) AS key_hash,
         coalesce(TRY_CAST(content['rt'] AS DOUBLE), 0) AS rt, 1::BIGINT AS cnt,
         (CASE WHEN regexp_full_match(content['status'], '[+-]?[0-9]+')
                    AND TRY_CAST(content['status'] AS BIGINT) < 400 THEN 1 ELSE 0 END)::BIGINT
           AS success_count,
         periods
  FROM passed
), mm AS (
  SELECT rule_id, dims, periods, minute, key_hash, sum(rt) AS rt, sum(cnt)::BIGINT AS cnt,
         sum(success_count)::BIGINT AS success_count
  FROM matches GROUP BY ALL
), pm AS (
  SELECT *, unnest(list_distinct(periods)) AS p FROM mm
), spread AS (
  SELECT *, unnest(generate_series(1, least(p, 3600) // 60)) AS k FROM pm
), period AS (
  SELECT key_hash || p::VARCHAR AS out_key, p AS period_s, minute + k * INTERVAL 1 MINUTE AS window_end,
         minute + k * INTERVAL 1 MINUTE - p * INTERVAL 1 SECOND AS period_start,
         rule_id, dims, periods, sum(rt) AS rt, sum(cnt)::BIGINT AS cnt,
         sum(success_count)::BIGINT AS success_count
  FROM spread GROUP BY ALL
)
SELECT * FROM period
