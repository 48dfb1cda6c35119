-- Exact counterpart of the sketch-estimated daily active devices.
SELECT CAST(timezone('Asia/Dubai', timezone('UTC', make_timestamp(event_timestamp))) AS DATE) AS local_date,
  app_info.id AS app_id, platform, count(DISTINCT user_pseudo_id)::DOUBLE AS devices, count(*) AS events
FROM app_events GROUP BY ALL
