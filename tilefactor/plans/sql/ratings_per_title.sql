-- Rating rows per title (N_j) with the dense title index.
SELECT title_id, CAST(row_number() OVER (ORDER BY title_id) - 1 AS BIGINT) AS j, n_j
FROM (SELECT title_id, count(*) AS n_j FROM rating_events GROUP BY title_id)
