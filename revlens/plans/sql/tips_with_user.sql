-- Clean tips without text, with their author.
WITH loaded_tips AS (
  SELECT text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         compliment_count, business_id, user_id
  FROM tips),
loaded_reviewers AS (
  SELECT user_id, name, review_count,
         CASE WHEN regexp_matches(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS member_since,
         friends, useful, funny, cool, fans, elite, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
  FROM reviewers),
clean_tips AS (SELECT DISTINCT * FROM loaded_tips),
clean_reviewers AS (SELECT DISTINCT * FROM loaded_reviewers),
tips_user AS (
  SELECT t.user_id, t.date, t.compliment_count, t.business_id, u.review_count, u.member_since,
         u.average_stars
  FROM clean_tips t LEFT JOIN clean_reviewers u ON t.user_id = u.user_id)
SELECT * FROM tips_user
