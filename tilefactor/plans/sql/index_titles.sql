-- Dense title index: rank of the title id among the distinct title ids, from 0.
SELECT title_id, CAST(row_number() OVER (ORDER BY title_id) - 1 AS BIGINT) AS j
FROM (SELECT DISTINCT title_id FROM rating_events)
