-- Whether each order row's raw line text mentions the welcome-offer product.
WITH promo_product AS (SELECT min(_id) AS pid FROM products WHERE sku = 'WP-STARTER-BOX'),
flags AS (
  SELECT _id AS order_id, state,
    CASE WHEN contains(line_items, (SELECT pid FROM promo_product)) THEN '1' ELSE '0' END AS wp_all_flg,
    CASE WHEN state = 'delivered' THEN
      CASE WHEN contains(line_items, (SELECT pid FROM promo_product)) THEN '1' ELSE '0' END END AS wp_success_flg
  FROM shop_orders
) SELECT * FROM flags
