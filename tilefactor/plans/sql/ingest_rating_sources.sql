-- Every event, every valid CSV line and every rating of a valid per-title file, repeats kept.
SELECT 'events' AS source, user_id, title_id, rating FROM rating_events
UNION ALL
SELECT 'lines' AS source, user_id, title_id, rating FROM (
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
)
UNION ALL
SELECT 'files' AS source, user_id, title_id, rating FROM (
WITH c AS (SELECT file_name,
                  string_split(regexp_replace(replace(content, E'\r\n', E'\n'), E'\n$', ''), E'\n') AS lines
           FROM title_files),
h AS (SELECT file_name, lines[1] AS header, lines[2:] AS body FROM c),
v AS (SELECT file_name, CAST(rtrim(header, ':') AS BIGINT) AS title_id, body FROM h
      WHERE regexp_full_match(header, '[+-]?[0-9]+:')
        AND TRY_CAST(rtrim(header, ':') AS BIGINT) IS NOT NULL
        AND NOT list_bool_or(list_transform(body, lambda x: regexp_full_match(x, '[+-]?[0-9]+:')))
        AND list_bool_and(list_transform(body, lambda x:
              regexp_full_match(x, '\s*')
              OR (len(string_split(x, ',')) >= 2
                  AND regexp_full_match(trim(string_split(x, ',')[1], E' \t'), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(string_split(x, ',')[1], E' \t') AS BIGINT) IS NOT NULL
                  AND regexp_full_match(trim(string_split(x, ',')[2], E' \t'),
                                        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))))),
r AS (SELECT file_name, title_id, unnest(body) AS line FROM v)
SELECT file_name, title_id, CAST(trim(string_split(line, ',')[1], E' \t') AS BIGINT) AS user_id,
       CAST(trim(string_split(line, ',')[2], E' \t') AS DOUBLE) AS rating
FROM r WHERE NOT regexp_full_match(line, '\s*')
)
