-- Ratings of the valid per-title files: header '<title_id>:', then 'user,rating[,...]' lines.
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
