-- Gold user profile as of 2025-05-01; the 30-day window is 2025-04-01 up to, not including, 2025-05-01.
WITH a AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_type = 'request') AS lr,
         sum(tokens_used) AS lt, sum(cost_usd) AS lc, max(event_date) AS lad,
         count(*) FILTER (WHERE event_type = 'request' AND event_date >= DATE '2025-04-01' AND event_date < DATE '2025-05-01') AS r30,
         sum(cost_usd) FILTER (WHERE event_date >= DATE '2025-04-01' AND event_date < DATE '2025-05-01') AS c30
  FROM {{clean_events}} GROUP BY user_id),
j AS (
  SELECT u.*, a.lr, a.lt, a.lc, a.lad, a.r30, a.c30, CAST(DATE '2025-05-01' - a.lad AS INT) AS idle
  FROM {{clean_users}} u LEFT JOIN a ON u.user_id = a.user_id)
SELECT user_key, user_id, email, first_name, last_name, country, signup_date,
       CAST(DATE '2025-05-01' - signup_date AS INT) AS days_since_signup,
       CAST(coalesce(lr, 0) AS BIGINT) AS lifetime_requests, CAST(lt AS BIGINT) AS lifetime_tokens,
       CAST(lc AS DECIMAL(18,6)) AS lifetime_cost_usd, lad AS last_activity_date,
       idle AS days_since_last_activity, CAST(coalesce(r30, 0) AS INT) AS last_30d_requests,
       CAST(c30 AS DECIMAL(18,6)) AS last_30d_cost_usd,
       CASE WHEN idle <= 7 THEN 'active' WHEN idle <= 30 THEN 'recent' WHEN idle <= 90 THEN 'dormant' ELSE 'inactive' END AS user_segment,
       CASE WHEN lc >= 1000 THEN 'enterprise' WHEN lc >= 100 THEN 'business' WHEN lc >= 10 THEN 'pro' ELSE 'free' END AS user_tier,
       CASE WHEN lad IS NULL THEN CAST(1 AS DECIMAL(18,6))
            ELSE least(CAST(1 AS DECIMAL(18,6)),
                       CAST(CAST((idle * 2000000 + 90) // 180 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6))) END AS risk_score,
       current_timestamp AS _gold_timestamp
FROM j
