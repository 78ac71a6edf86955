-- Staged users whose user_id is NULL.
SELECT * FROM {{stg_users}} WHERE user_id IS NULL
