-- Events, distinct users and mean in-range rating per trimmed, lower-cased device family.
SELECT coalesce(nullif(lower(trim(client)), ''), 'unknown') AS client, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM rating_events GROUP BY 1
