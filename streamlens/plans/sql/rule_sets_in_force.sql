-- Rules of each usable version with its validity interval.
WITH rd AS (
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
)
SELECT * FROM rules
