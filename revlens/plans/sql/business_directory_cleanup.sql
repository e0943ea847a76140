-- The business directory with the most frequent spelling of each city in its state.
WITH clean_businesses AS (
  SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
tidied AS (
  SELECT * REPLACE (trim(regexp_replace(city, '[ \t\r\n]+', ' ', 'g')) AS city,
                    upper(trim(regexp_replace(state, '[ \t\r\n]+', ' ', 'g'))) AS state)
  FROM clean_businesses),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY state, city) AS same_spelling FROM tidied)
SELECT * EXCLUDE (same_spelling) REPLACE (
         first_value(city) OVER (PARTITION BY state, lower(city) ORDER BY same_spelling DESC, city) AS city)
FROM counted
