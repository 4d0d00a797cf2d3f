-- Dense k-by-n title matrix: line f holds component f of every title in ascending id order.
WITH pt AS (
  SELECT title_id,
         max_nv > 1 AS conflict, [coalesce(c0, 0.0), coalesce(c1, 0.0), coalesce(c2, 0.0), coalesce(c3, 0.0), coalesce(c4, 0.0), coalesce(c5, 0.0), coalesce(c6, 0.0), coalesce(c7, 0.0), coalesce(c8, 0.0), coalesce(c9, 0.0)] AS raw,
         CAST(10 - present AS INTEGER) AS n_missing
  FROM (
    SELECT i.title_id, coalesce(max(p.nv), 0) AS max_nv, count(p.f) AS present,
           max(CASE WHEN f = 0 THEN v END) AS c0,
           max(CASE WHEN f = 1 THEN v END) AS c1,
           max(CASE WHEN f = 2 THEN v END) AS c2,
           max(CASE WHEN f = 3 THEN v END) AS c3,
           max(CASE WHEN f = 4 THEN v END) AS c4,
           max(CASE WHEN f = 5 THEN v END) AS c5,
           max(CASE WHEN f = 6 THEN v END) AS c6,
           max(CASE WHEN f = 7 THEN v END) AS c7,
           max(CASE WHEN f = 8 THEN v END) AS c8,
           max(CASE WHEN f = 9 THEN v END) AS c9
    FROM (SELECT DISTINCT title_id FROM title_factor_cells) i
    LEFT JOIN (SELECT title_id, f, count(DISTINCT value) AS nv, any_value(value) AS v
               FROM (SELECT DISTINCT title_id, f, value FROM title_factor_cells WHERE f BETWEEN 0 AND 9)
               GROUP BY title_id, f) p USING (title_id)
    GROUP BY i.title_id)),
cols AS (SELECT title_id, CASE WHEN conflict THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0] ELSE raw END AS v
         FROM pt)
SELECT CAST(g.f AS BIGINT) AS line, list(v[g.f + 1] ORDER BY title_id) AS "values"
FROM cols, range(10) g(f) GROUP BY g.f
