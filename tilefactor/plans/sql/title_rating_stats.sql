-- Per title summary of the current (latest) rating of each user.
WITH cur AS (
  SELECT user_id, title_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
         count(*) AS n
  FROM rating_events GROUP BY user_id, title_id)
SELECT title_id, count(*) AS n_users,
       count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS n_valid,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating,
       stddev_pop(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS stddev_rating,
       count(*) - count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS n_invalid,
       CAST(sum(n) AS BIGINT) AS n_events
FROM cur GROUP BY title_id
