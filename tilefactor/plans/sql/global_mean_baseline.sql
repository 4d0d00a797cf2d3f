-- Error of predicting the mean training rating for every held-out rating.
WITH s AS (
  SELECT rating, CASE WHEN ('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':' || CAST(title_id AS VARCHAR)), 1, 8))::BIGINT
                      / 4294967296.0 < 0.1 THEN 'test' ELSE 'train' END AS part
  FROM rating_events),
g AS (SELECT avg(rating) AS m FROM s WHERE part = 'train')
SELECT (SELECT m FROM g) AS global_mean, count(*) AS n_test,
       sqrt(avg((rating - (SELECT m FROM g)) * (rating - (SELECT m FROM g)))) AS rmse
FROM s WHERE part = 'test'
