-- Distinct reviewers per business, counted exactly (an estimate with zero error).
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews)
SELECT business_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS reviewers_estimate
FROM clean_reviews WHERE business_id IS NOT NULL GROUP BY business_id
