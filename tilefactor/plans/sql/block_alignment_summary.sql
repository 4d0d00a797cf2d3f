-- Ratings, users and titles meeting in each (stratum, block) tile of a 4-by-4 tiling.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i
           FROM (SELECT DISTINCT user_id FROM rating_events)),
     t AS (SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS j
           FROM (SELECT DISTINCT title_id FROM rating_events)),
     grid AS (SELECT s.s AS stratum, b.b AS block FROM range(4) s(s), range(4) b(b)),
     r AS (SELECT ((t.j - u.i) % 4 + 4) % 4 AS stratum, u.i % 4 AS block, count(*) AS n
           FROM rating_events e JOIN u USING (user_id) JOIN t USING (title_id) GROUP BY ALL),
     ub AS (SELECT i % 4 AS block, count(*) AS n FROM u GROUP BY ALL),
     tb AS (SELECT j % 4 AS tblock, count(*) AS n FROM t GROUP BY ALL)
SELECT CAST(g.stratum AS INTEGER) AS stratum, CAST(g.block AS INTEGER) AS block,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_ratings, CAST(coalesce(ub.n, 0) AS BIGINT) AS n_users,
       CAST(coalesce(tb.n, 0) AS BIGINT) AS n_titles
FROM grid g
LEFT JOIN r ON r.stratum = g.stratum AND r.block = g.block
LEFT JOIN ub ON ub.block = g.block
LEFT JOIN tb ON tb.tblock = (g.block + g.stratum) % 4
