-- Per title over the whole stream: distinct events, distinct users and the latest rated_at.
WITH d AS (SELECT DISTINCT * FROM rating_events)
SELECT title_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users, max(rated_at) AS last_rated_at
FROM d GROUP BY title_id
