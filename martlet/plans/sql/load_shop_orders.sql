-- Order rows whose line list is NULL or a valid JSON array, unchanged and with repeats.
SELECT _id, order_num, user_id, location_id, state, created_at, total, promo, line_items
FROM shop_orders
WHERE line_items IS NULL
   OR (json_valid(line_items) AND json_type(line_items::JSON) = 'ARRAY')
