-- Local wall-clock time, date, Sunday week and Friday week of every order row.
SELECT _id AS order_id, created_at, timezone('Asia/Dubai', created_at) AS created_local,
  CAST(timezone('Asia/Dubai', created_at) AS DATE) AS local_date,
  CAST(timezone('Asia/Dubai', created_at) AS DATE) - CAST(isodow(CAST(timezone('Asia/Dubai', created_at) AS DATE)) % 7 AS INTEGER) AS week_sunday,
  CAST(timezone('Asia/Dubai', created_at) AS DATE) - CAST((isodow(CAST(timezone('Asia/Dubai', created_at) AS DATE)) + 2) % 7 AS INTEGER) AS week_friday
FROM shop_orders
