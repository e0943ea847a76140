-- Clean tips, unchanged by a JSON Lines round trip.
WITH loaded_tips AS (
  SELECT text, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         compliment_count, business_id, user_id
  FROM tips),
clean_tips AS (SELECT DISTINCT * FROM loaded_tips)
SELECT * FROM clean_tips
