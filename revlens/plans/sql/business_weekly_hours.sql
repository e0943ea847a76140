-- Opening hours per business and weekday in minutes.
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
  WHERE regexp_matches(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'))
SELECT DISTINCT business_id, day, opens, closes,
       CAST(closes - opens + CASE WHEN closes <= opens THEN 1440 ELSE 0 END AS INTEGER) AS open_minutes
FROM spans
