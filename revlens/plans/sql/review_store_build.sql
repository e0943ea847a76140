-- Rows per table and calendar year after typing and removing exact duplicates.
WITH typed_reviews AS (
  SELECT DISTINCT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
typed_tips AS (
  SELECT DISTINCT text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         compliment_count, business_id, user_id
  FROM tips),
items AS (
  SELECT regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item
  FROM (SELECT unnest(string_split(date, ',')) AS item FROM (SELECT DISTINCT business_id, date FROM checkins))),
visits AS (
  SELECT try_strptime(item, '%Y-%m-%d %H:%M:%S') AS time FROM items
  WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT 'businesses' AS table_name, CAST(NULL AS INTEGER) AS year, count(*) AS row_count FROM (SELECT DISTINCT * FROM businesses)
UNION ALL SELECT 'reviewers', NULL, count(*) FROM (
  SELECT DISTINCT * REPLACE (CASE WHEN regexp_matches(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS member_since) FROM reviewers)
UNION ALL SELECT 'reviews', CAST(year(date) AS INTEGER), count(*) FROM typed_reviews GROUP BY ALL
UNION ALL SELECT 'tips', CAST(year(date) AS INTEGER), count(*) FROM typed_tips GROUP BY ALL
UNION ALL SELECT 'checkins', CAST(year(time) AS INTEGER), count(*) FROM visits WHERE time IS NOT NULL GROUP BY ALL
