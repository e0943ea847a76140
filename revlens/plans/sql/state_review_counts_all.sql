-- Business review count report for every state.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses)
SELECT state, business_id, min(name) AS business_name, CAST(sum(review_count) AS BIGINT) AS review_counts
FROM clean_businesses GROUP BY state, business_id
