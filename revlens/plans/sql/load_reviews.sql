-- Reviews under the declared schema; date text read as its leading yyyy-MM-dd.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews)
SELECT * FROM loaded_reviews
