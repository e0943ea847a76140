-- Review ids delivered in more than one version.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews)
SELECT review_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS copies
FROM (SELECT review_id, count(*) AS n FROM loaded_reviews WHERE review_id IS NOT NULL
      GROUP BY review_id, user_id, business_id, stars, date, text, useful, funny, cool)
GROUP BY review_id HAVING count(*) >= 2
