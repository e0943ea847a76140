-- Rated rows and mean rating per category.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
business_categories AS (
  SELECT business_id, stars, unnest(list_distinct(list_filter(
           list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), lambda x: x <> ''))) AS category
  FROM clean_businesses WHERE categories IS NOT NULL)
SELECT category, count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS rated_rows,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS avg_stars
FROM business_categories GROUP BY category
