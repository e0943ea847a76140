-- Row counts before and after exact duplicate removal.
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
SELECT 'businesses' AS table_name, (SELECT count(*) FROM loaded_businesses) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_businesses)) AS rows_out
UNION ALL SELECT 'reviewers', (SELECT count(*) FROM loaded_reviewers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_reviewers))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM loaded_reviews),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_reviews))
UNION ALL SELECT 'tips', (SELECT count(*) FROM loaded_tips),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_tips))
UNION ALL SELECT 'checkins', (SELECT count(*) FROM loaded_checkins),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_checkins))
