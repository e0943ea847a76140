-- City rating report for every state.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses)
SELECT state, city, avg(stars) AS avg_city_stars, count(stars) AS business_count
FROM clean_businesses GROUP BY state, city
