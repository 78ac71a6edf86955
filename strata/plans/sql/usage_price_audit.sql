-- Reported against expected cost, with the price found by looking through the catalog for each event.
WITH latest AS (
  SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM api_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_timestamp DESC NULLS LAST,
    user_id DESC NULLS LAST, event_type DESC NULLS LAST, model DESC NULLS LAST, provider DESC NULLS LAST,
    tokens_used DESC NULLS LAST, cost_usd DESC NULLS LAST, latency_ms DESC NULLS LAST, event_timestamp DESC NULLS LAST,
    session_id DESC NULLS LAST, tenant_id DESC NULLS LAST, payload DESC NULLS LAST) = 1),
valid AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM latest WHERE user_id IS NOT NULL AND event_type IN ('request', 'response', 'error') AND tokens_used >= 0 AND cost_usd >= 0 AND latency_ms >= 0),
tokens AS (SELECT *, row_number() OVER () AS id,
  CASE WHEN json_type(j, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.usage.prompt_tokens') AS INT) END AS prompt,
  CASE WHEN json_type(j, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.usage.completion_tokens') AS INT) END AS completion
  FROM valid),
priced AS (
  SELECT t.*, t.prompt::DECIMAL(10,0) * c.input_cost_per_1k + t.completion::DECIMAL(10,0) * c.output_cost_per_1k AS cost
  FROM tokens t LEFT JOIN model_catalog c ON c.model_id = t.model AND c.provider = t.provider
    AND t.event_timestamp IS NOT NULL AND (c.updated_at IS NULL OR c.updated_at <= t.event_timestamp)
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY c.updated_at DESC NULLS LAST,
    c.input_cost_per_1k DESC NULLS LAST, c.output_cost_per_1k DESC NULLS LAST) = 1),
sums AS (
  SELECT event_date, model, provider, count(*) AS events, count(*) FILTER (cost IS NULL) AS unpriced_events,
         sum(cost_usd) FILTER (cost IS NOT NULL) AS reported_usd, round(sum(cost)::DECIMAL(30,8) * 0.001, 6)::DECIMAL(28,6) AS expected_usd
  FROM priced GROUP BY ALL)
SELECT *, reported_usd - expected_usd AS difference_usd FROM sums
