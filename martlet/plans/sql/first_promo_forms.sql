-- Collapsed forms at their contact key's earliest time, ties kept.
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
) SELECT * FROM firsts
