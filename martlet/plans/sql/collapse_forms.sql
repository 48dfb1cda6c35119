-- Earliest filing time per key, contact, promoter, area and squad.
WITH keyed AS (
  SELECT right(contact, 9) AS contact_key, contact, promoter, your_area, your_squad, "timestamp"
  FROM promo_forms WHERE contact IS NOT NULL
), collapsed AS (
  SELECT contact_key, contact, promoter, your_area, your_squad, min("timestamp") AS "timestamp"
  FROM keyed GROUP BY ALL
) SELECT * FROM collapsed
