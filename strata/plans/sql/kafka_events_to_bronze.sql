-- Every broker record with the eleven event fields decoded; mistyped fields are NULL.
WITH r AS (SELECT *, decode(value) AS v FROM event_messages),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS js FROM r),
p AS (
  SELECT CASE WHEN json_type(js, '$.event_id') = 'VARCHAR' THEN json_extract_string(js, '$.event_id') END AS event_id,
         CASE WHEN json_type(js, '$.user_id') = 'VARCHAR' THEN json_extract_string(js, '$.user_id') END AS user_id,
         CASE WHEN json_type(js, '$.event_type') = 'VARCHAR' THEN json_extract_string(js, '$.event_type') END AS event_type,
         CASE WHEN json_type(js, '$.model') = 'VARCHAR' THEN json_extract_string(js, '$.model') END AS model,
         CASE WHEN json_type(js, '$.provider') = 'VARCHAR' THEN json_extract_string(js, '$.provider') END AS provider,
         CASE WHEN json_type(js, '$.tokens_used') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.tokens_used') AS INT) END AS tokens_used,
         CASE WHEN json_type(js, '$.cost_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.cost_usd') AS DOUBLE) END AS cost_usd,
         CASE WHEN json_type(js, '$.latency_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.latency_ms') AS INT) END AS latency_ms,
         CASE WHEN json_type(js, '$.session_id') = 'VARCHAR' THEN json_extract_string(js, '$.session_id') END AS session_id,
         CASE WHEN json_type(js, '$.tenant_id') = 'VARCHAR' THEN json_extract_string(js, '$.tenant_id') END AS tenant_id,
         CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END AS "timestamp",
         "timestamp" AS kafka_timestamp, topic, "partition", "offset"
  FROM j),
t AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                 THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}(:?\d{2})?)$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp
  FROM p)
SELECT event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id, tenant_id,
       "timestamp", kafka_timestamp, topic, "partition", "offset", current_timestamp AS _ingest_timestamp,
       event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
FROM t
