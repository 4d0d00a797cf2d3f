-- One row per (user, title) cell with the sum and number of its ratings.
SELECT user_id, title_id, sum(rating) AS rating_sum, count(*) AS n_rows
FROM rating_events GROUP BY user_id, title_id
