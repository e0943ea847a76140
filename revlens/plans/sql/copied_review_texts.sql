-- Texts posted under several review ids.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews)
SELECT text, count(DISTINCT review_id) AS review_ids, count(DISTINCT business_id) AS businesses
FROM clean_reviews WHERE text IS NOT NULL AND regexp_matches(text, '\S')
GROUP BY text HAVING count(DISTINCT review_id) >= 2
