-- User and day grid from local signup day within [2024-05-13, 2024-07-01).
WITH days AS (SELECT CAST(r AS DATE) AS execution_date FROM range(DATE '2024-05-13', DATE '2024-07-01', INTERVAL 1 DAY) t(r))
SELECT u._id AS user_id, days.execution_date FROM app_users u
JOIN days ON days.execution_date >= CAST(timezone('Asia/Dubai', u.created_at) AS DATE)
