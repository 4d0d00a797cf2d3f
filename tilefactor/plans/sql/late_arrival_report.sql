-- Per UTC day of ingested_at: rows, late rows, skewed clocks and the longest delay in seconds.
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(CASE WHEN epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000 THEN 1 END) AS n_late,
       count(CASE WHEN ingested_at < rated_at THEN 1 END) AS n_skewed,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(rated_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM rating_events GROUP BY 1
