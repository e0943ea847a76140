-- Check-ins of each business that no stated opening hours cover.
WITH loaded_businesses AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count, is_open, attributes, categories, hours
  FROM businesses),
clean_businesses AS (SELECT DISTINCT * FROM loaded_businesses),
hours_entries AS (
  SELECT business_id, day, json_extract_string(hours, '$."' || day || '"') AS span
  FROM (SELECT business_id, hours, unnest(json_keys(hours)) AS day
        FROM clean_businesses WHERE coalesce(json_valid(hours), false) AND json_type(hours) = 'OBJECT')),
spans AS (
  SELECT business_id, day,
         CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) * 60
       + CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS opens,
         CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) * 60
       + CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) AS closes
  FROM hours_entries
  WHERE regexp_matches(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$')),
weekly_hours AS (
  SELECT DISTINCT business_id, day, opens, closes,
         CAST(closes - opens + CASE WHEN closes <= opens THEN 1440 ELSE 0 END AS INTEGER) AS open_minutes
  FROM spans
  ),
stated AS (
  SELECT * FROM weekly_hours
  WHERE day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')),
checkin_items AS (
  SELECT business_id, regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS item
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item
        FROM (SELECT DISTINCT business_id, date FROM checkins))),
checkin_events AS (
  SELECT business_id, CAST(try_strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_time
  FROM checkin_items
  WHERE regexp_matches(item, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
visits AS (SELECT row_number() OVER () AS visit, * FROM checkin_events),
covered AS (
  SELECT DISTINCT visit
  FROM visits JOIN stated USING (business_id), range(0, 10) AS back(days)
  WHERE dayname(checkin_time - to_days(CAST(days AS INTEGER))) = day
    AND date_diff('minute', date_trunc('day', checkin_time), date_trunc('minute', checkin_time)) + 1440 * days
        BETWEEN opens AND opens + open_minutes - 1)
SELECT business_id, count(visit) AS checkins,
       count(visit) FILTER (WHERE visit NOT IN (SELECT visit FROM covered)) AS outside_checkins,
       CASE WHEN count(visit) > 0 THEN outside_checkins / count(visit) END AS outside_share
FROM (SELECT DISTINCT business_id FROM stated) LEFT JOIN visits USING (business_id)
GROUP BY business_id
