-- Invoice rows through the billing rule list; rows equal in (billing_id, _ingest_timestamp) are copies.
SELECT DISTINCT billing_id, user_id, regexp_replace(subscription_id, '^sub_', '', 'g') AS subscription_id,
       CAST(amount AS DOUBLE) AS amount, coalesce(upper(currency), 'USD') AS currency,
       lower(trim(status, ' ')) AS status, billing_period_start, billing_period_end, created_at, _ingest_timestamp
FROM billing_records
WHERE user_id IS NOT NULL
