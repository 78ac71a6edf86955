-- Most recently ingested row per invoice.
SELECT billing_id, user_id, subscription_id, amount, currency, status, billing_period_start,
       billing_period_end, created_at, _ingest_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY _ingest_timestamp DESC NULLS LAST) AS rn
      FROM billing_records)
WHERE rn = 1
