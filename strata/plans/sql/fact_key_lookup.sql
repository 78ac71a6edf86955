-- Staged events with user and model surrogate keys (NULL when unmatched).
SELECT e.event_id, du.user_key, bd.model_key, e.event_type, e.event_timestamp, e.event_date,
       e.tokens_used, e.cost_usd, e.latency_ms
FROM {{stg_events}} e
LEFT JOIN {{dim_users}} du ON e.user_id = du.user_id
LEFT JOIN {{build_dimension}} bd ON e.model = bd.model AND e.provider = bd.provider
