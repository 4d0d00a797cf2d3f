-- Train/test part of every row by an MD5 hash of its (user, title) cell.
SELECT user_id, title_id, rating, rated_at,
       CASE WHEN ('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':' || CAST(title_id AS VARCHAR)), 1, 8))::BIGINT
                 / 4294967296.0 < 0.1 THEN 'test' ELSE 'train' END AS part
FROM rating_events
