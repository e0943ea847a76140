-- Check-ins under the declared schema: the date of the first listed item.
WITH loaded_checkins AS (
  SELECT business_id, CASE WHEN regexp_matches(split_part(date, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(split_part(date, ',', 1), 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM checkins)
SELECT * FROM loaded_checkins
