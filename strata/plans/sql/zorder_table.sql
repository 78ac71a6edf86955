-- The daily usage table as written, before and after the Z-order rewrite.
SELECT * FROM {{daily_usage_metrics}}
