-- Users and titles of the stored model with missing, out-of-range, repeated, conflicting or
-- non-finite cells (k = 10); healthy ones give no row.
WITH cells AS (SELECT 'W' AS side, user_id AS id, f, value FROM user_factor_cells
               UNION ALL SELECT 'H' AS side, title_id AS id, f, value FROM title_factor_cells),
d AS (SELECT side, id, f, value, count(*) AS c FROM cells GROUP BY ALL),
p AS (SELECT side, id,
             CAST(10 - count(DISTINCT CASE WHEN f BETWEEN 0 AND 9 THEN f END) AS INTEGER) AS n_missing,
             CAST(coalesce(sum(CASE WHEN f NOT BETWEEN 0 AND 9 THEN c END), 0) AS INTEGER) AS n_out_of_range,
             CAST(sum(c - 1) AS INTEGER) AS n_repeated,
             count(CASE WHEN f BETWEEN 0 AND 9 THEN 1 END) > count(DISTINCT CASE WHEN f BETWEEN 0 AND 9 THEN f END) AS conflict,
             CAST(count(CASE WHEN f BETWEEN 0 AND 9 AND NOT isfinite(value) THEN 1 END) AS INTEGER) AS n_non_finite
      FROM d GROUP BY side, id)
SELECT * FROM p
WHERE n_missing > 0 OR n_out_of_range > 0 OR n_repeated > 0 OR conflict OR n_non_finite > 0
