-- Request-only daily metrics; percentiles take the value at rank ceil(q * n).
WITH r AS (SELECT * FROM {{stg_events}} WHERE event_type = 'request')
SELECT event_date, tenant_id, model, provider,
       count(*) AS total_requests, count(*) AS total_requests_count,
       CAST(0 AS BIGINT) AS total_responses_count,
       CAST(sum(tokens_used) AS BIGINT) AS total_tokens,
       avg(latency_ms) AS avg_latency_ms,
       list_sort(list(latency_ms))[CAST(ceil(0.50 * count(*)) AS BIGINT)] AS p50_latency_ms,
       list_sort(list(latency_ms))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95_latency_ms,
       list_sort(list(latency_ms))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_latency_ms,
       max(latency_ms) AS max_latency_ms,
       CAST(sum(cost_usd) AS DECIMAL(28,6)) AS total_cost_usd,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM r
GROUP BY event_date, tenant_id, model, provider
