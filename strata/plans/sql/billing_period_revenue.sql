-- Revenue per billing period, normalised currency and status, from each invoice's current row.
WITH c AS (
  SELECT billing_period_start, upper(trim(currency, ' ')) AS currency, lower(trim(status, ' ')) AS status,
         amount, user_id
  FROM {{latest_billing_status}})
SELECT billing_period_start, currency, status, count(*) AS invoices,
       CAST(sum(amount) AS DECIMAL(28,6)) AS total_amount, count(DISTINCT user_id) AS users
FROM c GROUP BY billing_period_start, currency, status
