-- Mobile release-build events of the two classifieds apps.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform,
  app_info.id AS app_id, app_info.version AS app_version
FROM app_events
WHERE platform IN ('ANDROID', 'IOS')
  AND app_info.id IN ('com.example.classifieds', 'com.example.classifieds.lite')
  AND app_info.version IS NOT NULL AND NOT contains(app_info.version, 'debug')
