-- Distinct page-view events as 59-column warehouse rows.
SELECT strftime(epoch_ms(nginx_time_ms + 28800000), '%Y%m%d') AS nginx_date,
       event_id::VARCHAR AS event_id,
       strftime(epoch_ms(nginx_time_ms + 28800000), '%H') AS nginx_hour,
       nginx_time_ms::BIGINT AS nginx_time,
       app_key::BIGINT AS app_key,
       NULL::VARCHAR AS device_id,
       publish::VARCHAR AS publish,
       imei::VARCHAR AS imei,
       mac::VARCHAR AS mac,
       imsi::VARCHAR AS imsi,
       idfa::VARCHAR AS idfa,
       uid::VARCHAR AS uid,
       lat::DOUBLE AS lat,
       lon::DOUBLE AS lon,
       NULL::VARCHAR AS province,
       NULL::VARCHAR AS city,
       NULL::INTEGER AS city_key,
       os::VARCHAR AS os,
       os_version::VARCHAR AS os_version,
       pkg::VARCHAR AS pkg,
       app_version_code::BIGINT AS version_code,
       sdk_version::VARCHAR AS sdk_version,
       app_version::VARCHAR AS app_version,
       NULL::INTEGER AS screen_width,
       NULL::INTEGER AS screen_height,
       network::VARCHAR AS access_network,
       country::VARCHAR AS country,
       device_spec::VARCHAR AS device_spec,
       time_zone::VARCHAR AS time_zone,
       service_provider::VARCHAR AS sp,
       language::VARCHAR AS language,
       channel::VARCHAR AS channel,
       event::VARCHAR AS event_type,
       event_time_ms::BIGINT AS event_time,
       content_id::VARCHAR AS content_id,
       content_model::VARCHAR AS content_model,
       NULL::VARCHAR AS project,
       NULL::VARCHAR AS p_table,
       NULL::VARCHAR AS cm_module,
       NULL::BIGINT AS cm_id,
       NULL::VARCHAR AS alg_from,
       position::INTEGER AS position,
       module::VARCHAR AS module,
       start_no::INTEGER AS start_num,
       args::VARCHAR AS args,
       NULL::BIGINT AS card_id,
       NULL::BIGINT AS category_id,
       NULL::BIGINT AS topic_id,
       NULL::BIGINT AS circle_id,
       NULL::BIGINT AS remind_id,
       NULL::BIGINT AS subject_id,
       NULL::BIGINT AS story_id,
       NULL::BIGINT AS item_id,
       NULL::BIGINT AS section_id,
       client_ip::VARCHAR AS ip,
       user_agent::VARCHAR AS user_agent,
       x3d::DOUBLE AS x3d,
       y3d::DOUBLE AS y3d,
       z3d::DOUBLE AS z3d
FROM (SELECT DISTINCT ON (event_id) * FROM page_views)
