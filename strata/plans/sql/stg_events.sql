-- Staging events: latest delivery per event_id (ties broken on the value columns), then valid rows only.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingest_timestamp DESC NULLS LAST,
             user_id ASC NULLS FIRST, event_type ASC NULLS FIRST, model ASC NULLS FIRST,
             provider ASC NULLS FIRST, tokens_used ASC NULLS FIRST, cost_usd ASC NULLS FIRST,
             latency_ms ASC NULLS FIRST, event_timestamp ASC NULLS FIRST,
             session_id ASC NULLS FIRST, tenant_id ASC NULLS FIRST) AS rn
  FROM api_events)
SELECT event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms,
       event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       tenant_id, session_id, _ingest_timestamp, current_timestamp AS _silver_timestamp
FROM ranked
WHERE rn = 1 AND user_id IS NOT NULL AND event_type IN ('request', 'response', 'error')
  AND tokens_used >= 0 AND cost_usd >= 0 AND latency_ms >= 0
