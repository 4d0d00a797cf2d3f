-- Distinct users, distinct titles, rating rows and distinct (user, title) cells.
SELECT count(DISTINCT user_id) AS m, count(DISTINCT title_id) AS n, count(*) AS nnz,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, title_id FROM rating_events)) AS cells
FROM rating_events
