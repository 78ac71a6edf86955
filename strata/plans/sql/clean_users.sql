-- Silver users: staged users with id and email, one per email, keyed by user_id.
WITH p AS (SELECT * FROM {{stg_users}} WHERE user_id IS NOT NULL AND email IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY email
    ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _ingest_timestamp DESC NULLS LAST,
             user_id ASC NULLS FIRST) AS rn
  FROM p)
SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key, first_name, last_name, email,
       sha256(email) AS email_hash, phone, age, country,
       CAST(timezone('UTC', created_at) AS DATE) AS signup_date, _ingest_timestamp,
       current_timestamp AS _silver_timestamp
FROM r WHERE rn = 1
