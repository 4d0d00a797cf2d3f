-- Dense user index: rank of the user id among the distinct user ids, from 0.
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS i
FROM (SELECT DISTINCT user_id FROM rating_events)
