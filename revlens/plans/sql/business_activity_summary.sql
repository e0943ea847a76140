-- Distinct reviews, tips and check-ins per business.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
loaded_tips AS (
  SELECT text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         compliment_count, business_id, user_id
  FROM tips),
clean_tips AS (SELECT DISTINCT * FROM loaded_tips),
checkin_items AS (
  SELECT business_id, regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item
        FROM (SELECT DISTINCT business_id, date FROM checkins))),
checkin_events AS (
  SELECT business_id, CAST(try_strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_time
  FROM checkin_items
  WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT ids.business_id, CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, CAST(coalesce(t.n, 0) AS BIGINT) AS tips,
       CAST(coalesce(c.n, 0) AS BIGINT) AS checkins
FROM (SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL) ids
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n FROM loaded_reviews GROUP BY 1) r
       ON ids.business_id = r.business_id
LEFT JOIN (SELECT business_id, count(*) AS n FROM clean_tips GROUP BY 1) t ON ids.business_id = t.business_id
LEFT JOIN (SELECT business_id, count(*) AS n FROM checkin_events GROUP BY 1) c ON ids.business_id = c.business_id
