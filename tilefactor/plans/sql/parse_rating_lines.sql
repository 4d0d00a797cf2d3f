-- Valid CSV lines as typed ratings: one trailing CR dropped, at least three fields, the first
-- two signed 64-bit integers and the third a signed decimal after trimming spaces and tabs.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM rating_lines),
f AS (SELECT file_name, line_no, body, string_split(body, ',') AS parts FROM l
      WHERE NOT regexp_full_match(body, '\s*')),
t AS (SELECT file_name, line_no, len(parts) AS n,
             trim(parts[1], E' \t') AS a, trim(parts[2], E' \t') AS b, trim(parts[3], E' \t') AS c
      FROM f)
SELECT file_name, line_no, CAST(a AS BIGINT) AS user_id, CAST(b AS BIGINT) AS title_id,
       CAST(c AS DOUBLE) AS rating
FROM t
WHERE n >= 3
  AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
