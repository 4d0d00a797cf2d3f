-- The five titles and five users with the most rows, ties to the smaller id, and their share.
WITH t AS (SELECT 'title' AS kind, title_id AS id, count(*) AS n_rows FROM rating_events GROUP BY title_id),
     u AS (SELECT 'user' AS kind, user_id AS id, count(*) AS n_rows FROM rating_events GROUP BY user_id),
     r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY n_rows DESC, id) AS INTEGER) AS rank,
                  id, n_rows FROM (SELECT * FROM t UNION ALL SELECT * FROM u))
SELECT kind, rank, id, n_rows, n_rows / (SELECT count(*) FROM rating_events) AS share
FROM r WHERE rank <= 5
