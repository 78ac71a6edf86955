-- Per model, provider and UTC hour; percentiles at rank ceil(q * n).
WITH e AS (SELECT *, to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour FROM {{stg_events}})
SELECT model, provider, hour,
       count(*) AS total_calls,
       avg(latency_ms) AS avg_latency,
       list_sort(list(latency_ms))[CAST(ceil(0.50 * count(*)) AS BIGINT)] AS p50_latency,
       list_sort(list(latency_ms))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95_latency,
       list_sort(list(latency_ms))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_latency,
       max(latency_ms) AS max_latency,
       CAST(sum(tokens_used) AS BIGINT) AS total_tokens,
       CAST(sum(cost_usd) AS DECIMAL(28,6)) AS total_cost
FROM e
GROUP BY model, provider, hour
