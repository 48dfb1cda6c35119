-- Users with the first forms of their phone filed within 24 hours of local signup time.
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
) SELECT * FROM matched
