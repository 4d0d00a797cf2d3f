-- Per user activity: titles, events, mean current in-range rating, first and last rating time.
WITH cur AS (
  SELECT user_id, title_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
  FROM rating_events GROUP BY user_id, title_id),
m AS (SELECT user_id, avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
      FROM cur GROUP BY user_id)
SELECT e.user_id, count(DISTINCT e.title_id) AS n_titles, count(*) AS n_events,
       any_value(m.mean_rating) AS mean_rating, min(e.rated_at) AS first_rated_at,
       max(e.rated_at) AS last_rated_at
FROM rating_events e JOIN m USING (user_id) GROUP BY e.user_id
