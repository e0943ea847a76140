-- Clean reviews with business and reviewer.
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
loaded_reviewers AS (
  SELECT user_id, name, review_count,
         CASE WHEN regexp_matches(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS member_since,
         friends, useful, funny, cool, fans, elite, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
  FROM reviewers),
clean_reviews AS (SELECT DISTINCT * FROM loaded_reviews),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
clean_reviewers AS (SELECT DISTINCT * FROM loaded_reviewers),
reviews_business AS (
  SELECT r.business_id, r.review_id, r.user_id, r.stars, r.date, r.useful, r.funny, r.cool,
         b.city, b.state, b.name, b.stars AS business_stars
  FROM clean_reviews r LEFT JOIN clean_businesses b ON r.business_id = b.business_id),
reviews_business_user AS (
  SELECT rb.user_id, rb.business_id, rb.review_id, rb.stars, rb.date, rb.useful, rb.funny, rb.cool,
         rb.city, rb.state, rb.name, rb.business_stars, u.name AS user_name,
         u.review_count AS user_review_count, u.member_since, u.average_stars AS user_average_stars
  FROM reviews_business rb LEFT JOIN clean_reviewers u ON rb.user_id = u.user_id)
SELECT * FROM reviews_business_user
