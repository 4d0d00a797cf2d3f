-- Per (stratum, block) tile of a 4-by-4 tiling: ratings and its most rated title (ties to the smaller id).
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i
           FROM (SELECT DISTINCT user_id FROM rating_events)),
     t AS (SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS j
           FROM (SELECT DISTINCT title_id FROM rating_events)),
     c AS (SELECT ((t.j - u.i) % 4 + 4) % 4 AS stratum, u.i % 4 AS block, e.title_id, count(*) AS n
           FROM rating_events e JOIN u USING (user_id) JOIN t USING (title_id) GROUP BY ALL),
     r AS (SELECT stratum, block, sum(n) AS n_ratings,
                  arg_max(title_id, (n, -title_id)) AS hottest_title_id, max(n) AS hottest_title_rows
           FROM c GROUP BY ALL),
     grid AS (SELECT s.s AS stratum, b.b AS block FROM range(4) s(s), range(4) b(b))
SELECT CAST(g.stratum AS INTEGER) AS stratum, CAST(g.block AS INTEGER) AS block,
       CAST(coalesce(r.n_ratings, 0) AS BIGINT) AS n_ratings, r.hottest_title_id,
       CAST(coalesce(r.hottest_title_rows, 0) AS BIGINT) AS hottest_title_rows
FROM grid g LEFT JOIN r ON r.stratum = g.stratum AND r.block = g.block
