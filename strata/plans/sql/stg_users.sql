-- Staging users: latest version per user_id, names and country title-cased per space-separated word,
-- email trimmed and lower-cased, phone reduced to ASCII digits.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _ingest_timestamp DESC NULLS LAST,
             first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST,
             phone ASC NULLS FIRST, age ASC NULLS FIRST, country ASC NULLS FIRST,
             created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn
  FROM user_records),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT user_id,
       CASE WHEN first_name IS NOT NULL THEN array_to_string(list_transform(string_split(trim(first_name, ' '), ' '),
            lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS first_name,
       CASE WHEN last_name IS NOT NULL THEN array_to_string(list_transform(string_split(trim(last_name, ' '), ' '),
            lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS last_name,
       lower(trim(email, ' ')) AS email,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
       age,
       CASE WHEN country IS NOT NULL THEN array_to_string(list_transform(string_split(trim(country, ' '), ' '),
            lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS country,
       created_at, updated_at, _ingest_timestamp, current_timestamp AS _silver_timestamp
FROM latest
