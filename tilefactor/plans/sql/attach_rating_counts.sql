-- Every rating row with its indices and the whole-table row counts of its user and title.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i, n_i
           FROM (SELECT user_id, count(*) AS n_i FROM rating_events GROUP BY user_id)),
     t AS (SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS j, n_j
           FROM (SELECT title_id, count(*) AS n_j FROM rating_events GROUP BY title_id))
SELECT e.user_id, e.title_id, CAST(u.i AS BIGINT) AS i, CAST(t.j AS BIGINT) AS j, e.rating,
       u.n_i, t.n_j
FROM rating_events e JOIN u USING (user_id) JOIN t USING (title_id)
