-- Business attributes, one row per member.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses)
SELECT DISTINCT business_id, attribute, json_extract_string(attributes, '$."' || attribute || '"') AS value
FROM (SELECT business_id, attributes, unnest(json_keys(attributes)) AS attribute
      FROM clean_businesses WHERE coalesce(json_valid(attributes), false) AND json_type(attributes) = 'OBJECT')
