-- One row per (session_id, user_key) of silver events, keyed in natural order.
WITH s AS (
  SELECT session_id, user_key, min(event_timestamp) AS ss, max(event_timestamp) AS se,
         count(*) FILTER (WHERE event_type = 'request') AS rq, sum(tokens_used) AS tk, sum(cost_usd) AS cs,
         list_sort(list_distinct(list(model))) AS mu,
         count(*) FILTER (WHERE event_type = 'error') AS ec
  FROM {{clean_events}}
  WHERE session_id IS NOT NULL AND user_key IS NOT NULL
  GROUP BY session_id, user_key)
SELECT row_number() OVER (ORDER BY session_id, user_key) AS session_key, session_id, user_key,
       CAST(strftime(timezone('UTC', ss), '%Y%m%d') AS INT) AS date_key,
       ss AS session_start, se AS session_end,
       CAST(CAST(((epoch_us(se) - epoch_us(ss)) * 2 + 60) // 120 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS session_duration_minutes,
       CAST(rq AS INT) AS requests_in_session, CAST(tk AS BIGINT) AS tokens_in_session,
       CAST(cs AS DECIMAL(18,6)) AS cost_in_session_usd, mu AS models_used, CAST(ec AS INT) AS error_count,
       current_timestamp AS _gold_timestamp
FROM s
