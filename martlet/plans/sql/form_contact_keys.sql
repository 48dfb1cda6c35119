-- Forms with a contact, keyed by its last nine characters as typed.
WITH keyed AS (
  SELECT right(contact, 9) AS contact_key, contact, promoter, your_area, your_squad, "timestamp"
  FROM promo_forms WHERE contact IS NOT NULL
) SELECT * FROM keyed
