-- Silver events: staged events with every required field and the silver user key.
SELECT e.event_id, e.user_id, e.event_type, e.model, e.provider, e.tokens_used, e.cost_usd,
       e.latency_ms, e.event_timestamp, e.event_date, u.user_key, e.tenant_id, e.session_id,
       e._ingest_timestamp, e._silver_timestamp, 'stg_events' AS _source_table
FROM {{stg_events}} e LEFT JOIN {{clean_users}} u ON e.user_id = u.user_id
WHERE e.event_id IS NOT NULL AND e.user_id IS NOT NULL AND e.event_type IS NOT NULL
  AND e.model IS NOT NULL AND e.event_timestamp IS NOT NULL
