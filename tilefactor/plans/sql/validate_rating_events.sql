-- Rows breaking a rule, with the first rule broken: rating outside 1..5, then clock skew.
SELECT user_id, title_id, rating, rated_at, ingested_at, client,
       CASE WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range' ELSE 'clock_skew' END AS reason
FROM rating_events
WHERE rating < 1 OR rating > 5 OR ingested_at < rated_at
