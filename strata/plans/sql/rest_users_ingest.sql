-- User records of 200 / JSON-array fetches, applied in fetch order above the running high-water mark.
WITH f AS (
  SELECT fetched_at, request_url, body FROM rest_pages
  WHERE status_code = 200 AND regexp_matches(body, '^\s*\[') AND json_valid(body)),
rec AS (SELECT fetched_at, request_url, unnest(json_extract(body, '$[*]')) AS r FROM f),
txt AS (
  SELECT fetched_at, request_url, r,
         json_extract_string(r, '$.created_at') AS c_txt, json_extract_string(r, '$.updated_at') AS u_txt,
         json_extract_string(r, '$.age') AS a_txt
  FROM rec),
typed AS (
  SELECT fetched_at, request_url,
         json_extract_string(r, '$.user_id') AS user_id, json_extract_string(r, '$.first_name') AS first_name,
         json_extract_string(r, '$.last_name') AS last_name, json_extract_string(r, '$.email') AS email,
         json_extract_string(r, '$.phone') AS phone,
         CASE WHEN regexp_matches(a_txt, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(a_txt) AS INT) END AS age,
         json_extract_string(r, '$.country') AS country,
         CASE WHEN regexp_matches(c_txt, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
              THEN TRY_CAST(CASE WHEN regexp_matches(c_txt, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN c_txt ELSE c_txt || 'Z' END AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_matches(u_txt, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
              THEN TRY_CAST(CASE WHEN regexp_matches(u_txt, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN u_txt ELSE u_txt || 'Z' END AS TIMESTAMPTZ) END AS updated_at
  FROM txt),
per_fetch AS (SELECT fetched_at, request_url, max(updated_at) AS fetch_max FROM typed GROUP BY 1, 2),
marks AS (
  SELECT fetched_at, request_url,
         max(fetch_max) OVER (ORDER BY fetched_at, request_url ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_fetch)
SELECT t.user_id, t.first_name, t.last_name, t.email, t.phone, t.age, t.country, t.created_at, t.updated_at,
       t.request_url AS _source_file, current_timestamp AS _ingest_timestamp
FROM typed t JOIN marks m ON t.fetched_at = m.fetched_at AND t.request_url = m.request_url
WHERE m.mark IS NULL OR t.updated_at > m.mark
