-- Audit activity per UTC day, action and status class, one row per log_id.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM audit_records)
SELECT CAST(timezone('UTC', log_timestamp) AS DATE) AS log_date, action,
       substring(CAST(status_code AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS lines, count(DISTINCT user_id) AS users, avg(response_time_ms) AS avg_response_time_ms
FROM l GROUP BY 1, 2, 3
