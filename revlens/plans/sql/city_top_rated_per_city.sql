-- Ten most reviewed rows of every city.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses)
SELECT state, city,
       CAST(row_number() OVER (PARTITION BY state, city ORDER BY review_count DESC NULLS LAST,
            stars DESC NULLS LAST, business_id ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
       business_id, name, stars, review_count
FROM clean_businesses QUALIFY rank <= 10
