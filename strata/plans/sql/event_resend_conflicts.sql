-- Event ids delivered more than once, their distinct versions, and whether staging kept them.
WITH v AS (
  SELECT event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, event_timestamp,
         count(*) AS n, min(_ingest_timestamp) AS f, max(_ingest_timestamp) AS l
  FROM api_events WHERE event_id IS NOT NULL
  GROUP BY ALL),
i AS (
  SELECT event_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions, min(f) AS first_ingest, max(l) AS last_ingest
  FROM v GROUP BY event_id HAVING sum(n) > 1)
SELECT i.*, event_id IN (SELECT event_id FROM {{stg_events}} WHERE event_id IS NOT NULL) AS kept
FROM i
