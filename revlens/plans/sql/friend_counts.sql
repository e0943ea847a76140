-- Distinct friends per member.
WITH friend_items AS (
  SELECT user_id, unnest(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS friend
  FROM reviewers)
SELECT ids.user_id, CAST(coalesce(f.n, 0) AS BIGINT) AS friend_count
FROM (SELECT DISTINCT user_id FROM reviewers) ids
LEFT JOIN (SELECT user_id, count(DISTINCT friend) AS n FROM friend_items
           WHERE friend <> '' AND friend <> 'None' AND friend <> user_id GROUP BY 1) f
       ON ids.user_id = f.user_id
