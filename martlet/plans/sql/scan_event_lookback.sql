-- Event rows of shards strictly after 2024-07-01 minus 45 days, no upper bound.
SELECT * FROM app_events WHERE event_date > DATE '2024-05-17'
