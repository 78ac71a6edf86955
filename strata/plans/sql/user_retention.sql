-- Weekly cohorts, each joined to all weeks up to the last one.
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', event_timestamp))::DATE AS week FROM api_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ('request', 'response', 'error')),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_users, unnest(range(0, ((SELECT max(week) FROM active) - cohort_week) // 7 + 1)) AS week_number FROM cohorts),
visits AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(*) AS n FROM active JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_week, week_number, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM grid LEFT JOIN visits USING (cohort_week, week_number)
