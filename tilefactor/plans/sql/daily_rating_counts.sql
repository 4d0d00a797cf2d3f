-- Per UTC day of rated_at: distinct events, users and titles.
WITH d AS (SELECT DISTINCT * FROM rating_events)
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(DISTINCT title_id) AS n_titles
FROM d GROUP BY 1
