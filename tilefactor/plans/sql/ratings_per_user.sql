-- Rating rows per user (N_i) with the dense user index.
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS i, n_i
FROM (SELECT user_id, count(*) AS n_i FROM rating_events GROUP BY user_id)
