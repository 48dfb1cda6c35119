-- First text value of each parameter key the jobs read.
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'after_push')[1].value.string_value AS after_push,
  list_filter(event_params, lambda p: p.key = 'utm_source')[1].value.string_value AS utm_source,
  list_filter(event_params, lambda p: p.key = 'utm_medium')[1].value.string_value AS utm_medium,
  list_filter(event_params, lambda p: p.key = 'utm_campaign')[1].value.string_value AS utm_campaign,
  list_filter(event_params, lambda p: p.key = 'link')[1].value.string_value AS link,
  list_filter(event_params, lambda p: p.key = 'message_source')[1].value.string_value AS message_source,
  list_filter(event_params, lambda p: p.key = 'firebase_screen')[1].value.string_value AS firebase_screen,
  list_filter(event_params, lambda p: p.key = 'order_id')[1].value.string_value AS order_id
FROM app_events
