-- User dimension: staged users left-joined to their staged events, banded, keyed in natural order.
WITH j AS (
  SELECT u.user_id, u.first_name, u.last_name, u.email, u.country, u.created_at,
         min(e.event_timestamp) AS first_activity, max(e.event_timestamp) AS last_activity,
         count(DISTINCT e.event_id) AS lifetime_events,
         CAST(sum(e.tokens_used) AS BIGINT) AS lifetime_tokens,
         CAST(sum(e.cost_usd) AS DECIMAL(28,6)) AS lifetime_cost,
         count(DISTINCT e.model) AS models_used,
         count(DISTINCT e.event_date) AS active_days
  FROM {{stg_users}} u LEFT JOIN {{stg_events}} e ON u.user_id = e.user_id
  GROUP BY u.user_id, u.first_name, u.last_name, u.email, u.country, u.created_at),
d AS (
  SELECT *,
         CAST(CAST(timezone('UTC', last_activity) AS DATE) - CAST(timezone('UTC', first_activity) AS DATE) AS INT) AS days_since_signup,
         CAST(DATE '2025-05-01' - CAST(timezone('UTC', last_activity) AS DATE) AS INT) AS days_since_last_activity
  FROM j)
SELECT row_number() OVER (ORDER BY user_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                                   email ASC NULLS FIRST, country ASC NULLS FIRST, created_at ASC NULLS FIRST) AS user_key,
       user_id, first_name, last_name, email, country, created_at AS signup_date,
       first_activity, last_activity, days_since_signup, days_since_last_activity,
       lifetime_events, lifetime_tokens, lifetime_cost, models_used, active_days,
       CASE WHEN days_since_last_activity <= 7 THEN 'active' WHEN days_since_last_activity <= 30 THEN 'recent'
            WHEN days_since_last_activity <= 90 THEN 'dormant' ELSE 'inactive' END AS user_segment,
       CASE WHEN lifetime_cost >= 1000 THEN 'enterprise' WHEN lifetime_cost >= 100 THEN 'business'
            WHEN lifetime_cost >= 10 THEN 'pro' ELSE 'free' END AS tier
FROM d
