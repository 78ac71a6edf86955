-- Per-user lifetime usage over the cleaned stream rows, as of 2025-05-01.
WITH a AS (
  SELECT user_id, count(*) AS total_events, CAST(sum(tokens_used) AS BIGINT) AS lifetime_tokens,
         sum(cost_usd) AS lifetime_cost, max(event_timestamp) AS last_activity, min(event_timestamp) AS first_activity,
         count(DISTINCT model) AS models_used
  FROM {{stream_clean_events}} GROUP BY user_id)
SELECT *, CAST(CAST(timezone('UTC', last_activity) AS DATE) - CAST(timezone('UTC', first_activity) AS DATE) AS INT) AS days_active,
       DATE '2025-05-01' - CAST(timezone('UTC', last_activity) AS DATE) <= 30 AS is_active_30d
FROM a
