-- User factor cells packed into one length-10 vector per user; conflicts give a null vector.
WITH pu AS (
  SELECT user_id,
         max_nv > 1 AS conflict, [coalesce(c0, 0.0), coalesce(c1, 0.0), coalesce(c2, 0.0), coalesce(c3, 0.0), coalesce(c4, 0.0), coalesce(c5, 0.0), coalesce(c6, 0.0), coalesce(c7, 0.0), coalesce(c8, 0.0), coalesce(c9, 0.0)] AS raw,
         CAST(10 - present AS INTEGER) AS n_missing
  FROM (
    SELECT i.user_id, coalesce(max(p.nv), 0) AS max_nv, count(p.f) AS present,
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
    FROM (SELECT DISTINCT user_id FROM user_factor_cells) i
    LEFT JOIN (SELECT user_id, f, count(DISTINCT value) AS nv, any_value(value) AS v
               FROM (SELECT DISTINCT user_id, f, value FROM user_factor_cells WHERE f BETWEEN 0 AND 9)
               GROUP BY user_id, f) p USING (user_id)
    GROUP BY i.user_id))
SELECT user_id, CASE WHEN conflict THEN NULL ELSE raw END AS vec, n_missing, (NOT pu.conflict AND list_bool_and(list_transform(pu.raw, lambda x: isfinite(x)))) AS usable FROM pu
