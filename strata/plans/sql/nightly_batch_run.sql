-- Rows of each table the nightly batch writes.
SELECT 'bronze_events_load' AS table_name, count(*) AS rows_written FROM api_events
UNION ALL SELECT 'bronze_users_load', count(*) FROM user_records
UNION ALL SELECT 'stg_events', count(*) FROM {{stg_events}}
UNION ALL SELECT 'stg_users', count(*) FROM {{stg_users}}
UNION ALL SELECT 'dim_models', count(*) FROM {{dim_models}}
UNION ALL SELECT 'daily_request_metrics', count(*) FROM {{daily_request_metrics}}
UNION ALL SELECT 'daily_usage_metrics', count(*) FROM {{daily_usage_metrics}}
UNION ALL SELECT 'hourly_model_performance', count(*) FROM {{hourly_model_performance}}
UNION ALL SELECT 'dim_users', count(*) FROM {{dim_users}}
