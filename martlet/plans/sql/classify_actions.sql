-- Session events tagged with each action type they count as.
WITH traffic AS (
  SELECT * FROM app_events
  WHERE platform IN ('ANDROID', 'IOS')
    AND app_info.id IN ('com.example.classifieds', 'com.example.classifieds.lite')
    AND app_info.version IS NOT NULL AND NOT contains(app_info.version, 'debug')
    AND event_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-15'
),
instants AS (
  SELECT user_pseudo_id, event_timestamp, count(*) AS n_rows FROM traffic GROUP BY 1, 2
),
flags AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR event_timestamp - prev_ts >= 1860000000 THEN 1 ELSE 0 END AS start_session
  FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS prev_ts FROM instants)
),
counters AS (
  SELECT user_pseudo_id, event_timestamp,
    sum(start_session) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_n
  FROM flags
),
sessions AS (
  SELECT t.event_date, t.event_timestamp, t.event_name, t.user_pseudo_id, t.platform,
    CAST(timezone('Asia/Almaty', timezone('UTC', make_timestamp(t.event_timestamp))) AS DATE) AS local_date,
    c.session_n, t.event_params
  FROM traffic t JOIN counters c USING (user_pseudo_id, event_timestamp)
),
sessionized AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform, local_date, session_n,
    strftime(local_date, '%Y-%m-%d') || '-' || user_pseudo_id || '-' || CAST(session_n AS VARCHAR) AS session_id,
    event_params
  FROM sessions
), actions AS (
  SELECT local_date, session_id, user_pseudo_id, platform, event_timestamp, 'view_ad' AS action FROM sessionized WHERE event_name = 'view_ad'
  UNION ALL
  SELECT local_date, session_id, user_pseudo_id, platform, event_timestamp, 'phone' FROM sessionized WHERE event_name = 'phone_show'
  UNION ALL
  SELECT local_date, session_id, user_pseudo_id, platform, event_timestamp, 'message' FROM sessionized
    WHERE event_name = 'message_send' AND list_filter(event_params, lambda p: p.key = 'message_source')[1].value.string_value = 'advert'
  UNION ALL
  SELECT local_date, session_id, user_pseudo_id, platform, event_timestamp, 'contact' FROM sessionized
    WHERE event_name = 'phone_show'
       OR (event_name = 'message_send' AND list_filter(event_params, lambda p: p.key = 'message_source')[1].value.string_value = 'advert')
  UNION ALL
  SELECT local_date, session_id, user_pseudo_id, platform, event_timestamp, 'new_ad' FROM sessionized WHERE event_name = 'new_advert_success'
)
SELECT * FROM actions
