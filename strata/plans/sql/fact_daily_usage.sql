-- Daily usage fact keyed to the model dimension; new users are those whose first event day is the group's day.
WITH ce AS {{clean_events}},
lk AS (SELECT model_id, min(model_key) AS model_key FROM {{dim_models}} GROUP BY model_id),
first_day AS (SELECT user_id, min(event_date) AS fd FROM ce GROUP BY user_id),
m AS (
  SELECT ce.*, lk.model_key,
         year(ce.event_date) * 10000 + month(ce.event_date) * 100 + day(ce.event_date) AS date_key,
         first_day.fd
  FROM ce JOIN lk ON ce.model = lk.model_id JOIN first_day ON ce.user_id = first_day.user_id),
g AS (
  SELECT m.date_key, m.model_key, CAST(NULL AS BIGINT) AS user_key, m.tenant_id,
         count(*) FILTER (WHERE event_type = 'request') AS total_requests,
         sum(tokens_used) AS total_tokens, sum(cost_usd) AS cost,
         sum(latency_ms) AS lat_sum, count(latency_ms) AS lat_n,
         list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS lats,
         max(latency_ms) AS max_latency_ms,
         count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE event_date = fd) AS new_users
  FROM m GROUP BY m.date_key, m.model_key, m.tenant_id )
SELECT CAST(date_key AS INT) AS date_key, model_key, user_key, tenant_id,
       CAST(total_requests AS BIGINT) AS total_requests,
       CAST(NULL AS BIGINT) AS total_tokens_input, CAST(NULL AS BIGINT) AS total_tokens_output,
       CAST(total_tokens AS BIGINT) AS total_tokens,
       CAST(cost AS DECIMAL(18,6)) AS total_cost_usd,
       CAST(CAST((lat_sum * 2000000 + lat_n) // (2 * lat_n) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS avg_latency_ms,
       CAST(lats[CAST(ceil(0.50 * lat_n) AS BIGINT)] AS DECIMAL(18,6)) AS p50_latency_ms,
       CAST(lats[CAST(ceil(0.95 * lat_n) AS BIGINT)] AS DECIMAL(18,6)) AS p95_latency_ms,
       CAST(lats[CAST(ceil(0.99 * lat_n) AS BIGINT)] AS DECIMAL(18,6)) AS p99_latency_ms,
       max_latency_ms,
       CAST(users AS INT) AS unique_users, CAST(new_users AS INT) AS new_users,
       CAST(users - new_users AS INT) AS returning_users,
       current_timestamp AS _gold_timestamp
FROM g
