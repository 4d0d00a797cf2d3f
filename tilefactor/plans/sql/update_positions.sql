-- Visiting position in each tile (d = 4) and the per-update rates of epochs 0 and 1 (beta = 0.6).
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i
           FROM (SELECT DISTINCT user_id FROM rating_events)),
     t AS (SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS j
           FROM (SELECT DISTINCT title_id FROM rating_events)),
     c AS (SELECT e.user_id, e.title_id, e.rating, u.i, t.j,
                  ((t.j - u.i) % 4 + 4) % 4 AS stratum, u.i % 4 AS block
           FROM rating_events e JOIN u USING (user_id) JOIN t USING (title_id)),
     p AS (SELECT *, row_number() OVER (PARTITION BY stratum, block ORDER BY i, j, rating) - 1 AS p
           FROM c)
SELECT user_id, title_id, rating, CAST(stratum AS INTEGER) AS stratum, CAST(block AS INTEGER) AS block,
       CAST(p AS BIGINT) AS p, pow(1000.0 + p, -0.6) AS rate_0,
       pow(1000.0 + (SELECT count(*) FROM rating_events) + p, -0.6) AS rate_1
FROM p
