-- Each distinct event once, as the de-duplicating ingest stream appends them.
SELECT DISTINCT user_id, title_id, rating, rated_at, ingested_at, client FROM rating_events
