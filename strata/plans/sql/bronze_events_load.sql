-- Landed events unchanged, with their UTC event date.
SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM api_events
