-- Check-ins per business and day.
WITH checkin_items AS (
  SELECT business_id, regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item
        FROM (SELECT DISTINCT business_id, date FROM checkins))),
checkin_events AS (
  SELECT business_id, CAST(try_strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_time
  FROM checkin_items
  WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT business_id, CAST(checkin_time AS DATE) AS date, count(*) AS checkins
FROM checkin_events GROUP BY 1, 2
