-- The dropping JSON check over raw records and the four warn checks over the cleaned rows.
WITH c AS {{stream_clean_events}}
SELECT 'valid_json' AS expectation, 'drop' AS action, count(*) AS rows_checked,
       count(*) FILTER (WHERE value IS NULL) AS violations
FROM event_messages WHERE topic = 'user-events'
UNION ALL SELECT 'valid_user_id', 'warn', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM c
UNION ALL SELECT 'valid_event_type', 'warn', count(*), count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('request', 'response', 'error')) FROM c
UNION ALL SELECT 'valid_tokens', 'warn', count(*), count(*) FILTER (WHERE tokens_used IS NULL OR tokens_used < 0) FROM c
UNION ALL SELECT 'valid_cost', 'warn', count(*), count(*) FILTER (WHERE cost_usd IS NULL OR cost_usd < 0) FROM c
