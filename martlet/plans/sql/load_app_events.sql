-- Event rows that carry every required field, unchanged and with repeats.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, user_first_touch_timestamp,
       platform, app_info, event_params
FROM app_events
WHERE event_date IS NOT NULL
  AND event_timestamp IS NOT NULL
  AND event_name IS NOT NULL
  AND user_pseudo_id IS NOT NULL
