-- Delivered order rows.
SELECT * FROM shop_orders WHERE state = 'delivered'
