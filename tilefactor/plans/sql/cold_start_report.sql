-- Per UTC request day: requests scored and failed for a new user, title or both.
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
    GROUP BY i.user_id)),
pt AS (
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
wu AS (SELECT user_id, raw AS w FROM pu WHERE (NOT pu.conflict AND list_bool_and(list_transform(pu.raw, lambda x: isfinite(x))))),
ht AS (SELECT title_id, raw AS h FROM pt WHERE (NOT pt.conflict AND list_bool_and(list_transform(pt.raw, lambda x: isfinite(x))))),
s AS (SELECT CAST(q.requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
             CASE WHEN w IS NOT NULL AND h IS NOT NULL THEN 'scored'
                  WHEN w IS NULL AND h IS NULL THEN 'no_both'
                  WHEN w IS NULL THEN 'no_user' ELSE 'no_title' END AS status
      FROM score_requests q LEFT JOIN wu USING (user_id) LEFT JOIN ht USING (title_id))
SELECT day, count(*) AS n_requests, count(CASE WHEN status = 'scored' THEN 1 END) AS n_scored,
       count(CASE WHEN status = 'no_user' THEN 1 END) AS n_no_user,
       count(CASE WHEN status = 'no_title' THEN 1 END) AS n_no_title,
       count(CASE WHEN status = 'no_both' THEN 1 END) AS n_no_both
FROM s GROUP BY day
