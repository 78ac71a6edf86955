-- Rows per stored dataset once the flow has caught up and the marts are refreshed.
SELECT 'raw_events' AS dataset, count(*) AS row_count FROM event_messages WHERE topic = 'user-events'
UNION ALL SELECT 'clean_events', count(*) FROM {{stream_clean_events}}
UNION ALL SELECT 'daily_metrics', count(*) FROM {{daily_model_metrics}}
UNION ALL SELECT 'user_360', count(*) FROM {{user_360}}
