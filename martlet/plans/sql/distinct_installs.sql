-- Distinct installs per feed and customer.
WITH identities AS (
  SELECT 'ios' AS platform,
    CASE WHEN json_type(event_value, '$.af_customer_id') IN ('OBJECT', 'ARRAY') THEN NULL
         ELSE json_extract_string(event_value, '$.af_customer_id') END AS customer_id,
    event_name, event_time, install_time, media_source, channel, campaign
  FROM (SELECT *, CASE WHEN json_valid(event_value) THEN
                    CASE WHEN json_type(event_value) = 'OBJECT' THEN
                      coalesce(json_type(event_value, '$.af_customer_id') <> 'NULL', false) END END AS has_id
        FROM install_events_ios)
  WHERE has_id
  UNION ALL
  SELECT 'android' AS platform,
    CASE WHEN json_type(event_value, '$.af_customer_id') IN ('OBJECT', 'ARRAY') THEN NULL
         ELSE json_extract_string(event_value, '$.af_customer_id') END AS customer_id,
    event_name, event_time, install_time, media_source, channel, campaign
  FROM (SELECT *, CASE WHEN json_valid(event_value) THEN
                    CASE WHEN json_type(event_value) = 'OBJECT' THEN
                      coalesce(json_type(event_value, '$.af_customer_id') <> 'NULL', false) END END AS has_id
        FROM install_events_android)
  WHERE has_id
), dist AS (
  SELECT DISTINCT platform, customer_id, install_time, media_source, channel, campaign FROM identities
) SELECT * FROM dist
