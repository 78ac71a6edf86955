-- Nested payload fields; values of another JSON type are NULL.
WITH p AS (SELECT event_id, _ingest_timestamp, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
           FROM api_events),
t AS (SELECT *, CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts FROM p)
SELECT event_id, _ingest_timestamp,
       CASE WHEN json_type(j, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.usage.prompt_tokens') AS INT) END AS prompt_tokens,
       CASE WHEN json_type(j, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.usage.completion_tokens') AS INT) END AS completion_tokens,
       CASE WHEN json_type(j, '$.client.sdk') = 'VARCHAR' THEN json_extract_string(j, '$.client.sdk') END AS client_sdk,
       CASE WHEN json_type(j, '$.client.version') = 'VARCHAR' THEN json_extract_string(j, '$.client.version') END AS client_version,
       CASE WHEN json_type(j, '$.error.message') = 'VARCHAR' THEN json_extract_string(j, '$.error.message') END AS error_message,
       CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
            THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ) END AS payload_time
FROM t
