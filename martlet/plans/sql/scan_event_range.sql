-- Event rows of the export shards 2024-03-01 through 2024-06-15.
SELECT * FROM app_events WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-15'
