-- Position of each delivered order row among its user's, by time then id.
WITH seq AS (
  SELECT _id AS order_id, user_id, order_num, created_at,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at, _id) AS INTEGER) AS number_order
  FROM shop_orders WHERE state = 'delivered'
) SELECT * FROM seq
