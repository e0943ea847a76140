-- Null count of each column holding nulls, per loaded table.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
loaded_reviewers AS (
  SELECT user_id, name, review_count,
         CASE WHEN regexp_matches(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS member_since,
         friends, useful, funny, cool, fans, elite, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
  FROM reviewers),
loaded_reviews AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
loaded_tips AS (
  SELECT text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         compliment_count, business_id, user_id
  FROM tips),
loaded_checkins AS (
  SELECT business_id, CASE WHEN regexp_matches(split_part(date, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(split_part(date, ',', 1), 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM checkins)
SELECT * FROM (
SELECT 'businesses' AS table_name, 'business_id' AS column_name, CAST(count(*) - count(business_id) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'name' AS column_name, CAST(count(*) - count(name) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'address' AS column_name, CAST(count(*) - count(address) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'state' AS column_name, CAST(count(*) - count(state) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'postal_code' AS column_name, CAST(count(*) - count(postal_code) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'latitude' AS column_name, CAST(count(*) - count(latitude) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'longitude' AS column_name, CAST(count(*) - count(longitude) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'stars' AS column_name, CAST(count(*) - count(stars) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'review_count' AS column_name, CAST(count(*) - count(review_count) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'is_open' AS column_name, CAST(count(*) - count(is_open) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'attributes' AS column_name, CAST(count(*) - count(attributes) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'categories' AS column_name, CAST(count(*) - count(categories) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'businesses' AS table_name, 'hours' AS column_name, CAST(count(*) - count(hours) AS BIGINT) AS null_count FROM loaded_businesses
UNION ALL SELECT 'reviewers' AS table_name, 'user_id' AS column_name, CAST(count(*) - count(user_id) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'name' AS column_name, CAST(count(*) - count(name) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'review_count' AS column_name, CAST(count(*) - count(review_count) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'member_since' AS column_name, CAST(count(*) - count(member_since) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'friends' AS column_name, CAST(count(*) - count(friends) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'useful' AS column_name, CAST(count(*) - count(useful) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'funny' AS column_name, CAST(count(*) - count(funny) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'cool' AS column_name, CAST(count(*) - count(cool) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'fans' AS column_name, CAST(count(*) - count(fans) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'elite' AS column_name, CAST(count(*) - count(elite) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'average_stars' AS column_name, CAST(count(*) - count(average_stars) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_hot' AS column_name, CAST(count(*) - count(compliment_hot) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_more' AS column_name, CAST(count(*) - count(compliment_more) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_profile' AS column_name, CAST(count(*) - count(compliment_profile) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_cute' AS column_name, CAST(count(*) - count(compliment_cute) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_list' AS column_name, CAST(count(*) - count(compliment_list) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_note' AS column_name, CAST(count(*) - count(compliment_note) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_plain' AS column_name, CAST(count(*) - count(compliment_plain) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_cool' AS column_name, CAST(count(*) - count(compliment_cool) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_funny' AS column_name, CAST(count(*) - count(compliment_funny) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_writer' AS column_name, CAST(count(*) - count(compliment_writer) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviewers' AS table_name, 'compliment_photos' AS column_name, CAST(count(*) - count(compliment_photos) AS BIGINT) AS null_count FROM loaded_reviewers
UNION ALL SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) - count(review_id) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'user_id' AS column_name, CAST(count(*) - count(user_id) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'business_id' AS column_name, CAST(count(*) - count(business_id) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'stars' AS column_name, CAST(count(*) - count(stars) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'date' AS column_name, CAST(count(*) - count(date) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'text' AS column_name, CAST(count(*) - count(text) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'useful' AS column_name, CAST(count(*) - count(useful) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'funny' AS column_name, CAST(count(*) - count(funny) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'reviews' AS table_name, 'cool' AS column_name, CAST(count(*) - count(cool) AS BIGINT) AS null_count FROM loaded_reviews
UNION ALL SELECT 'tips' AS table_name, 'text' AS column_name, CAST(count(*) - count(text) AS BIGINT) AS null_count FROM loaded_tips
UNION ALL SELECT 'tips' AS table_name, 'date' AS column_name, CAST(count(*) - count(date) AS BIGINT) AS null_count FROM loaded_tips
UNION ALL SELECT 'tips' AS table_name, 'compliment_count' AS column_name, CAST(count(*) - count(compliment_count) AS BIGINT) AS null_count FROM loaded_tips
UNION ALL SELECT 'tips' AS table_name, 'business_id' AS column_name, CAST(count(*) - count(business_id) AS BIGINT) AS null_count FROM loaded_tips
UNION ALL SELECT 'tips' AS table_name, 'user_id' AS column_name, CAST(count(*) - count(user_id) AS BIGINT) AS null_count FROM loaded_tips
UNION ALL SELECT 'checkins' AS table_name, 'business_id' AS column_name, CAST(count(*) - count(business_id) AS BIGINT) AS null_count FROM loaded_checkins
UNION ALL SELECT 'checkins' AS table_name, 'date' AS column_name, CAST(count(*) - count(date) AS BIGINT) AS null_count FROM loaded_checkins
) WHERE null_count > 0
