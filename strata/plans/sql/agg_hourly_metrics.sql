-- Hourly gold metrics per model key of silver events.
WITH lk AS (SELECT model_id, min(model_key) AS model_key FROM {{dim_models}} GROUP BY model_id),
m AS (
  SELECT ce.*, lk.model_key, CAST(strftime(timezone('UTC', ce.event_timestamp), '%Y%m%d%H') AS INT) AS hour_key
  FROM {{clean_events}} ce JOIN lk ON ce.model = lk.model_id),
g AS (
  SELECT hour_key, model_key,
         count(*) FILTER (WHERE event_type = 'request') AS rq, sum(tokens_used) AS tk, sum(cost_usd) AS cs,
         sum(latency_ms) AS lat_sum, count(latency_ms) AS lat_n,
         list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS lats,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE event_type = 'error') AS errors, count(*) AS n
  FROM m GROUP BY hour_key, model_key)
SELECT hour_key, CAST(hour_key // 100 AS INT) AS date_key, model_key,
       CAST(rq AS BIGINT) AS total_requests, CAST(tk AS BIGINT) AS total_tokens,
       CAST(cs AS DECIMAL(18,6)) AS total_cost_usd,
       CAST(CAST((lat_sum * 2000000 + lat_n) // (2 * lat_n) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS avg_latency_ms,
       CAST(lats[CAST(ceil(0.95 * lat_n) AS BIGINT)] AS DECIMAL(18,6)) AS p95_latency_ms,
       CAST(users AS INT) AS unique_users,
       CAST(CAST((errors * 2000000 + n) // (2 * n) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS error_rate,
       current_timestamp AS _gold_timestamp
FROM g
