-- Occurrences of each rating value among distinct events, and their share.
WITH d AS (SELECT DISTINCT * FROM rating_events)
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY rating
