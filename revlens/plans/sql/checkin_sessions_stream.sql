-- Runs of check-ins of one business in which none comes more than six hours after the one before.
WITH checkin_items AS (
  SELECT business_id, regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item
        FROM (SELECT DISTINCT business_id, date FROM checkins))),
checkin_events AS (
  SELECT business_id, CAST(try_strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_time
  FROM checkin_items
  WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
marked AS (
  SELECT *, coalesce(checkin_time > lag(checkin_time) OVER w + INTERVAL 6 HOUR, true) AS begins
  FROM checkin_events WINDOW w AS (PARTITION BY business_id ORDER BY checkin_time)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins)
              OVER (PARTITION BY business_id ORDER BY checkin_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked)
SELECT business_id, min(checkin_time) AS session_start, max(checkin_time) AS session_end, count(*) AS checkins
FROM numbered GROUP BY business_id, session_no
