-- Emails held by more than one staged user row.
SELECT email, count(*) AS duplicates FROM {{stg_users}} WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
