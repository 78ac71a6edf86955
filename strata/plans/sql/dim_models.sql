-- Current catalog row per (model_id, provider), keyed in natural order.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY model_id, provider
    ORDER BY updated_at DESC NULLS LAST, model_name ASC NULLS FIRST, model_family ASC NULLS FIRST,
             context_window ASC NULLS FIRST, input_cost_per_1k ASC NULLS FIRST,
             output_cost_per_1k ASC NULLS FIRST, is_active ASC NULLS FIRST) AS rn
  FROM model_catalog)
SELECT row_number() OVER (ORDER BY model_id ASC NULLS FIRST, provider ASC NULLS FIRST) AS model_key,
       model_id, model_name, provider, model_family, context_window, input_cost_per_1k,
       output_cost_per_1k, is_active, current_timestamp AS _silver_timestamp
FROM r WHERE rn = 1
