-- Businesses with a rating label.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
labelled AS (
  SELECT *, CASE WHEN stars < 3 THEN 'bad' ELSE 'good' END AS bad_or_good
  FROM clean_businesses)
SELECT * FROM labelled
