-- Review rows per state and rating.
WITH loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
reviews_business AS (
  SELECT r.business_id, r.review_id, r.user_id, r.stars, r.date, r.useful, r.funny, r.cool,
         b.city, b.state, b.name, b.stars AS business_stars
  FROM clean_reviews r LEFT JOIN clean_businesses b ON r.business_id = b.business_id)
SELECT state, stars, count(*) AS review_rows FROM reviews_business GROUP BY state, stars
