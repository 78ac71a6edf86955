-- Calendar rows for every day between the first and last UTC event date; Sunday is 1.
WITH b AS (SELECT min(CAST(timezone('UTC', event_timestamp) AS DATE)) AS lo,
                  max(CAST(timezone('UTC', event_timestamp) AS DATE)) AS hi FROM api_events),
d AS (SELECT CAST(g AS DATE) AS date_value FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT CAST(year(date_value) * 10000 + month(date_value) * 100 + day(date_value) AS INT) AS date_key, date_value,
       CAST(year(date_value) AS INT) AS year, CAST(quarter(date_value) AS INT) AS quarter, CAST(month(date_value) AS INT) AS month,
       monthname(date_value) AS month_name, CAST(weekofyear(date_value) AS INT) AS week_of_year,
       CAST(dayofweek(date_value) + 1 AS INT) AS day_of_week, dayname(date_value) AS day_name,
       dayofweek(date_value) IN (0, 6) AS is_weekend, day(date_value) = 1 AS is_month_start,
       date_value = last_day(date_value) AS is_month_end,
       'FY' || CAST(year(date_value) AS VARCHAR) || '-Q' || CAST(quarter(date_value) AS VARCHAR) AS fiscal_quarter
FROM d
