-- Current ratings as the stream of merged batches leaves them: same as one merge of all events.
SELECT user_id, title_id,
       arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
       max(rated_at) AS rated_at, count(*) AS n_events
FROM rating_events GROUP BY user_id, title_id
