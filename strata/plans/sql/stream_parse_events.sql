-- Non-NULL raw user-events payloads decoded into six fields, broker time kept.
WITH raw AS (SELECT decode(value) AS raw_value, "timestamp" AS event_timestamp FROM event_messages
             WHERE topic = 'user-events' AND value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(raw_value) AND json_type(raw_value) = 'OBJECT' THEN raw_value END AS js FROM raw)
SELECT CASE WHEN json_type(js, '$.user_id') = 'VARCHAR' THEN json_extract_string(js, '$.user_id') END AS user_id,
       CASE WHEN json_type(js, '$.event_type') = 'VARCHAR' THEN json_extract_string(js, '$.event_type') END AS event_type,
       CASE WHEN json_type(js, '$.model') = 'VARCHAR' THEN json_extract_string(js, '$.model') END AS model,
       CASE WHEN json_type(js, '$.tokens_used') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.tokens_used') AS INT) END AS tokens_used,
       CASE WHEN json_type(js, '$.cost_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.cost_usd') AS DOUBLE) END AS cost_usd,
       CASE WHEN json_type(js, '$.latency_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.latency_ms') AS INT) END AS latency_ms,
       event_timestamp, current_timestamp AS processed_at
FROM j
