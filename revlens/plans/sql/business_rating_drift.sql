-- Stored business rating against review mean.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews)
SELECT p.business_id, p.stars, CAST(coalesce(m.n, 0) AS BIGINT) AS review_rows, m.a AS review_avg_stars,
       m.a - CAST(p.stars AS DOUBLE) AS drift
FROM (SELECT DISTINCT business_id, stars FROM businesses) p
LEFT JOIN (SELECT business_id, count(*) AS n, avg(stars) AS a FROM clean_reviews
           WHERE stars IS NOT NULL GROUP BY 1) m ON p.business_id = m.business_id
