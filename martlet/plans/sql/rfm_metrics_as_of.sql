-- Per-user delivered metrics over order rows dated up to 2024-06-30 (Dubai).
WITH ord AS (
  SELECT user_id, _id, state, total, CAST(timezone('Asia/Dubai', created_at) AS DATE) AS d FROM shop_orders
) SELECT user_id,
    max(CASE WHEN state = 'delivered' THEN d END) AS last_order_day,
    count(DISTINCT CASE WHEN state = 'delivered' THEN _id END) AS cnt_orders,
    sum(CASE WHEN state = 'delivered' THEN total END) AS total
  FROM ord WHERE d <= DATE '2024-06-30' GROUP BY user_id
