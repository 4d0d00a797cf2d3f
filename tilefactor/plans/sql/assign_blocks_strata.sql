-- Block, title block and stratum of every rating for a 4-by-4 tiling.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i
           FROM (SELECT DISTINCT user_id FROM rating_events)),
     t AS (SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS j
           FROM (SELECT DISTINCT title_id FROM rating_events))
SELECT e.user_id, e.title_id, CAST(u.i AS BIGINT) AS i, CAST(t.j AS BIGINT) AS j, e.rating,
       CAST(u.i % 4 AS INTEGER) AS block, CAST(t.j % 4 AS INTEGER) AS title_block,
       CAST(((t.j - u.i) % 4 + 4) % 4 AS INTEGER) AS stratum
FROM rating_events e JOIN u USING (user_id) JOIN t USING (title_id)
