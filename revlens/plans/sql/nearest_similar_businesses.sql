-- The ten nearest businesses sharing a category, by comparing all of them.
WITH places AS (
  SELECT DISTINCT business_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
  FROM businesses WHERE isfinite(latitude) AND isfinite(longitude)),
kinds AS (
  SELECT business_id, list_distinct(flatten(list(list_filter(
           list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), lambda x: x <> '')))) AS kinds
  FROM businesses WHERE categories IS NOT NULL GROUP BY business_id),
spots AS (SELECT * FROM places JOIN kinds USING (business_id)),
pairs AS (
  SELECT a.business_id, b.business_id AS other_business_id, len(list_intersect(a.kinds, b.kinds)) AS shared,
         min(2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS metres
  FROM spots a JOIN spots b ON a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds)
  GROUP BY ALL),
ranked AS (
  SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY round(metres), other_business_id) AS INTEGER) AS rank,
         other_business_id, CAST(round(metres) AS BIGINT) AS distance_m, CAST(shared AS INTEGER) AS shared_categories
  FROM pairs)
SELECT * FROM ranked WHERE rank <= 10
