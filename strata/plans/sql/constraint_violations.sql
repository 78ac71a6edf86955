-- Silver-events constraint violations over every landed event row.
WITH d AS (SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM api_events)
SELECT 'event_id' AS constraint_name, 'not_null' AS kind, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM d
UNION ALL SELECT 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM d
UNION ALL SELECT 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM d
UNION ALL SELECT 'model', 'not_null', count(*) FILTER (WHERE model IS NULL) FROM d
UNION ALL SELECT 'event_timestamp', 'not_null', count(*) FILTER (WHERE event_timestamp IS NULL) FROM d
UNION ALL SELECT 'event_date', 'not_null', count(*) FILTER (WHERE event_date IS NULL) FROM d
UNION ALL SELECT 'event_type_valid', 'check', count(*) FILTER (WHERE event_type NOT IN ('request', 'response', 'error')) FROM d
UNION ALL SELECT 'tokens_nonnegative', 'check', count(*) FILTER (WHERE tokens_used < 0) FROM d
UNION ALL SELECT 'cost_nonnegative', 'check', count(*) FILTER (WHERE cost_usd < 0) FROM d
UNION ALL SELECT 'latency_nonnegative', 'check', count(*) FILTER (WHERE latency_ms < 0) FROM d
