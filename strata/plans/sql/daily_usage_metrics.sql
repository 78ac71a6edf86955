-- All valid events per day, tenant, model and provider.
SELECT event_date, tenant_id, model, provider,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'request') AS total_requests,
       count(*) FILTER (WHERE event_type = 'response') AS total_responses,
       CAST(sum(tokens_used) AS BIGINT) AS total_tokens,
       avg(latency_ms) AS avg_latency_ms,
       CAST(sum(cost_usd) AS DECIMAL(28,6)) AS total_cost,
       count(DISTINCT user_id) AS unique_users
FROM {{stg_events}}
GROUP BY event_date, tenant_id, model, provider
