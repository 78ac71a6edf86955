-- Metered cost versus billed USD amount per user and month, March and April 2025.
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', event_date) AS DATE) AS m, sum(cost_usd) AS c
  FROM {{stg_events}}
  WHERE user_id IS NOT NULL AND CAST(date_trunc('month', event_date) AS DATE) IN (DATE '2025-03-01', DATE '2025-04-01')
  GROUP BY 1, 2),
b AS (
  SELECT user_id, CAST(date_trunc('month', billing_period_start) AS DATE) AS m, sum(amount) AS a
  FROM {{latest_billing_status}}
  WHERE user_id IS NOT NULL
    AND lower(trim(status, ' ')) IN ('paid', 'refunded') AND upper(trim(currency, ' ')) = 'USD'
    AND CAST(date_trunc('month', billing_period_start) AS DATE) IN (DATE '2025-03-01', DATE '2025-04-01')
  GROUP BY 1, 2)
SELECT coalesce(u.user_id, b.user_id) AS user_id, coalesce(u.m, b.m) AS billing_month,
       CAST(u.c AS DECIMAL(28,6)) AS usage_cost_usd, CAST(b.a AS DECIMAL(28,6)) AS billed_usd,
       CAST(b.a - u.c AS DECIMAL(29,6)) AS difference_usd
FROM u FULL OUTER JOIN b ON u.user_id = b.user_id AND u.m = b.m
