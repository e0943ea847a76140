-- Raw business lines that are not one JSON object.
SELECT line_no, line FROM business_feed
WHERE regexp_matches(line, '\S') AND NOT (coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT')
