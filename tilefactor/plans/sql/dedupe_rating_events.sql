-- One row per distinct event (all six columns equal, null client equal to null client).
SELECT DISTINCT user_id, title_id, rating, rated_at, ingested_at, client FROM rating_events
