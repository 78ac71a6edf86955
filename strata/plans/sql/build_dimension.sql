-- Distinct (model, provider) pairs of staged events with a dense key in natural order.
SELECT row_number() OVER (ORDER BY model ASC NULLS FIRST, provider ASC NULLS FIRST) AS model_key, model, provider
FROM (SELECT DISTINCT model, provider FROM {{stg_events}})
