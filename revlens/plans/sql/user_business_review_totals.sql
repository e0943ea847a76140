-- Review totals per reviewer and business.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews)
SELECT user_id, business_id, count(*) AS review_rows, avg(stars) AS avg_stars,
       min(date) AS first_date, max(date) AS last_date
FROM clean_reviews WHERE stars IS NOT NULL AND review_id IS NOT NULL
GROUP BY user_id, business_id
