-- Dense keys for every distinct user id of the landed events, NULL first.
SELECT row_number() OVER (ORDER BY user_id ASC NULLS FIRST) AS user_key, user_id
FROM (SELECT DISTINCT user_id FROM api_events)
