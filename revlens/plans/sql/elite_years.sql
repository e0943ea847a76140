-- Elite years per member.
WITH elite_items AS (
  SELECT user_id, list_transform(string_split(elite, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS items
  FROM reviewers WHERE elite IS NOT NULL)
SELECT DISTINCT user_id, CAST(y AS INTEGER) AS year FROM (
  SELECT user_id, unnest(list_filter(items, lambda x: regexp_matches(x, '^[0-9]{4}$'))) AS y FROM elite_items
  UNION ALL
  SELECT user_id, '2020' FROM elite_items
  WHERE len(list_filter(range(1, len(items)), lambda i: items[i] = '20' AND items[i + 1] = '20')) > 0)
