-- Seeded start vectors (k = 4, seed 42) for every distinct user and title.
WITH u AS (SELECT user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
           FROM (SELECT DISTINCT user_id FROM rating_events)),
     t AS (SELECT title_id AS id, row_number() OVER (ORDER BY title_id) - 1 AS idx
           FROM (SELECT DISTINCT title_id FROM rating_events)),
     s AS (SELECT 'W' AS side, id, idx FROM u UNION ALL SELECT 'H' AS side, id, idx FROM t)
SELECT side, id, CAST(idx AS BIGINT) AS idx,
       list_transform(range(4), lambda f: ('0x' || substr(md5('42:' || side || ':' || CAST(idx AS VARCHAR) || ':' || CAST(f AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) AS vec
FROM s
