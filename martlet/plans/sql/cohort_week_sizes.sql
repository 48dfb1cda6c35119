-- Distinct devices per first-touch Friday week and app.
SELECT fd - CAST((isodow(fd) + 2) % 7 AS INTEGER) AS first_touch_week, app_id, count(DISTINCT user_pseudo_id) AS devices
FROM (SELECT CAST(timezone('Asia/Dubai', timezone('UTC', make_timestamp(user_first_touch_timestamp))) AS DATE) AS fd,
        app_info.id AS app_id, user_pseudo_id
      FROM app_events WHERE user_first_touch_timestamp IS NOT NULL)
GROUP BY ALL
