-- The user-events topic as raw text with broker time.
SELECT decode(value) AS raw_value, "timestamp" AS event_timestamp, current_timestamp AS _ingest_time
FROM event_messages WHERE topic = 'user-events'
