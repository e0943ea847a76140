-- Ten-row preview of the CA business review count report.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
business_review_counts AS (
  SELECT business_id, min(name) AS business_name, CAST(sum(review_count) AS BIGINT) AS review_counts
  FROM clean_businesses WHERE state = 'CA' GROUP BY business_id)
SELECT CAST(row_number() OVER (ORDER BY review_counts DESC NULLS LAST, business_id ASC) AS INTEGER) AS rank,
       business_id, business_name, review_counts
FROM business_review_counts
QUALIFY rank <= 10
ORDER BY rank
