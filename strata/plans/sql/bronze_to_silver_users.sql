-- Bronze users through the preset rules; one row per email, the smallest by the other columns.
WITH c AS (
  SELECT user_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email, coalesce(phone, '') AS phone, age, country, created_at,
         updated_at, _ingest_timestamp, _source_file
  FROM user_records),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY email
    ORDER BY user_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
             phone ASC NULLS FIRST, age ASC NULLS FIRST, country ASC NULLS FIRST, created_at ASC NULLS FIRST,
             updated_at ASC NULLS FIRST, _ingest_timestamp ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn
  FROM c)
SELECT user_id, first_name, last_name, email, phone, age, country, created_at, updated_at,
       _ingest_timestamp, _source_file, current_timestamp AS _transform_timestamp,
       'user_records' AS _source_table
FROM r WHERE rn = 1
