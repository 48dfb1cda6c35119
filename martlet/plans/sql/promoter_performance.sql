-- Users credited to each street promoter (codes trimmed and upper-cased) and their delivered orders and spend.
WITH rows AS (
  WITH keyed AS (
    SELECT right(contact, 9) AS contact_key, contact, promoter, your_area, your_squad, "timestamp"
    FROM promo_forms WHERE contact IS NOT NULL
  ), collapsed AS (
    SELECT contact_key, contact, promoter, your_area, your_squad, min("timestamp") AS "timestamp"
    FROM keyed GROUP BY ALL
  ), firsts AS (
    SELECT contact_key, contact, promoter, your_area, your_squad, "timestamp"
    FROM (SELECT *, min("timestamp") OVER (PARTITION BY contact_key) AS first_ts FROM collapsed)
    WHERE "timestamp" = first_ts
  ), matched AS (
    SELECT u._id AS user_id, u.created_at AS created_at_user, u.phone,
      f.contact_key, f.contact, f.promoter, f.your_area, f.your_squad, f."timestamp"
    FROM app_users u LEFT JOIN firsts f
      ON right(u.phone, 9) = f.contact_key
     AND timezone('Asia/Dubai', u.created_at) >= f."timestamp" - INTERVAL 24 HOUR
     AND timezone('Asia/Dubai', u.created_at) <= f."timestamp" + INTERVAL 24 HOUR
  ), identities AS (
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
  ), stacked AS (
    SELECT customer_id, install_time, media_source, channel, campaign FROM dist
  ), first_inst AS (
    SELECT customer_id, install_time, media_source, channel, campaign
    FROM (SELECT *, min(install_time) OVER (PARTITION BY customer_id) AS first_time FROM stacked)
    WHERE install_time = first_time
  ), with_install AS (
    SELECT m.user_id, m.created_at_user, m.phone, m.promoter, m.your_area, m.your_squad, m."timestamp",
      i.install_time, i.media_source, i.channel, i.campaign
    FROM matched m LEFT JOIN first_inst i ON i.customer_id = m.user_id
  ) SELECT * FROM with_install
), credited AS (
  SELECT DISTINCT upper(trim(promoter)) AS promoter, user_id FROM rows
  WHERE promoter IS NOT NULL
    AND coalesce(CAST("timestamp" AS DATE) < CAST(timezone('UTC', install_time) AS DATE)
                 OR install_time IS NULL OR media_source = 'restricted', false)
), per_user AS (
  SELECT user_id, count(DISTINCT _id) AS orders, sum(total) AS spend
  FROM shop_orders WHERE state = 'delivered' GROUP BY user_id
) SELECT c.promoter, count(*) AS users,
    count(*) FILTER (WHERE p.orders > 0) AS buyers,
    coalesce(sum(p.orders), 0) AS delivered_orders,
    CAST(sum(p.spend) AS DECIMAL(28,2)) AS delivered_total
  FROM credited c LEFT JOIN per_user p ON p.user_id = c.user_id
  GROUP BY c.promoter
