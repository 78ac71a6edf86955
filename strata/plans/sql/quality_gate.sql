-- Five user expectations; NULLs are ignored except by not_null.
WITH t AS {{stg_users}},
n AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE user_id IS NULL) AS mu,
         count(*) FILTER (WHERE email IS NULL) AS me,
         count(*) FILTER (WHERE age IS NULL) AS ma,
         count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+')) AS bad_re,
         count(*) FILTER (WHERE age < 0 OR age > 120) AS bad_age
  FROM t),
u AS (SELECT coalesce(sum(c), 0) AS dup FROM (SELECT email, count(*) AS c FROM t WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
SELECT 'not_null' AS expectation_type, 'user_id' AS column_name, mu = 0 AS success, total AS element_count,
       mu AS missing_count, mu AS unexpected_count,
       CASE WHEN total > 0 THEN 100.0::DOUBLE * mu / total END AS unexpected_percent FROM n
UNION ALL
SELECT 'unique', 'email', dup = 0, total, me, CAST(dup AS BIGINT),
       CASE WHEN total - me > 0 THEN 100.0::DOUBLE * dup / (total - me) END FROM n, u
UNION ALL
SELECT 'not_null', 'email', me = 0, total, me, me, CASE WHEN total > 0 THEN 100.0::DOUBLE * me / total END FROM n
UNION ALL
SELECT 'regex', 'email', bad_re = 0, total, me, bad_re,
       CASE WHEN total - me > 0 THEN 100.0::DOUBLE * bad_re / (total - me) END FROM n
UNION ALL
SELECT 'range', 'age', bad_age = 0, total, ma, bad_age,
       CASE WHEN total - ma > 0 THEN 100.0::DOUBLE * bad_age / (total - ma) END FROM n
