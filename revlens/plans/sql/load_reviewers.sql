-- Members under the declared schema.
WITH loaded_reviewers AS (
  SELECT user_id, name, review_count,
         CASE WHEN regexp_matches(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') AS DATE) END AS member_since,
         friends, useful, funny, cool, fans, elite, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
  FROM reviewers)
SELECT * FROM loaded_reviewers
