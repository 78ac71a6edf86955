-- Staged events with user_id and model renamed to key names, values unchanged.
SELECT event_id, user_id AS user_key, event_type, model AS model_key, provider, tokens_used, cost_usd,
       latency_ms, event_timestamp, event_date, tenant_id, session_id, _ingest_timestamp,
       _silver_timestamp, current_timestamp AS _fact_timestamp
FROM {{stg_events}}
