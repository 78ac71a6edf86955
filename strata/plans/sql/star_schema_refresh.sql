-- Rows of each silver and gold table the star schema refresh writes.
SELECT 'dim_models' AS table_name, count(*) AS rows_written FROM {{dim_models}}
UNION ALL SELECT 'clean_users', count(*) FROM {{clean_users}}
UNION ALL SELECT 'clean_events', count(*) FROM {{clean_events}}
UNION ALL SELECT 'dim_date', date_diff('day', min(event_date), max(event_date)) + 1 FROM {{clean_events}}
UNION ALL SELECT 'fact_daily_usage', count(*) FROM {{fact_daily_usage}}
UNION ALL SELECT 'fact_daily_usage_by_user', count(*) FROM {{fact_daily_usage_by_user}}
UNION ALL SELECT 'fact_sessions', count(*) FROM {{fact_sessions}}
UNION ALL SELECT 'dim_user_360', count(*) FROM {{dim_user_360}}
UNION ALL SELECT 'agg_hourly_metrics', count(*) FROM {{agg_hourly_metrics}}
