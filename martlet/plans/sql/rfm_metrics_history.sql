-- As-of metrics of buyers for every day of [2024-05-13, 2024-07-01), recomputed per day.
WITH ord AS (
  SELECT user_id, _id, state, total, CAST(timezone('Asia/Dubai', created_at) AS DATE) AS d FROM shop_orders
), days AS (SELECT CAST(r AS DATE) AS execution_date FROM range(DATE '2024-05-13', DATE '2024-07-01', INTERVAL 1 DAY) t(r)), hist AS (
  SELECT days.execution_date, o.user_id,
    max(CASE WHEN o.state = 'delivered' THEN o.d END) AS last_order_day,
    count(DISTINCT CASE WHEN o.state = 'delivered' THEN o._id END) AS cnt_orders,
    sum(CASE WHEN o.state = 'delivered' THEN o.total END) AS total
  FROM days JOIN ord o ON o.d <= days.execution_date
  GROUP BY days.execution_date, o.user_id
  HAVING count(DISTINCT CASE WHEN o.state = 'delivered' THEN o._id END) > 0
)
SELECT execution_date, user_id, last_order_day, cnt_orders, total FROM hist
