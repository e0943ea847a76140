-- Monthly review rows and mean rating per business category.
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
business_categories AS (
  SELECT business_id, stars, unnest(list_distinct(list_filter(
           list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), lambda x: x <> ''))) AS category
  FROM clean_businesses WHERE categories IS NOT NULL)
SELECT c.category, strftime(r.date, '%Y-%m') AS month, count(*) AS review_rows, avg(r.stars) AS stars_avg
FROM clean_reviews r
JOIN (SELECT DISTINCT business_id, category FROM business_categories) c ON r.business_id = c.business_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
