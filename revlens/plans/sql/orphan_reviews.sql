-- Reviews with a missing business or reviewer.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews)
SELECT review_id, user_id, business_id, date, missing_business, missing_user FROM (
  SELECT *, (business_id IS NULL OR business_id NOT IN
               (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)) AS missing_business,
            (user_id IS NULL OR user_id NOT IN
               (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL)) AS missing_user
  FROM clean_reviews)
WHERE missing_business OR missing_user
