-- The ten words with the highest uses * ln(N / n) of each business.
WITH texts AS (
  SELECT DISTINCT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         text, useful, funny, cool
  FROM reviews),
words AS (
  SELECT business_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word
  FROM texts WHERE business_id IS NOT NULL),
uses AS (SELECT business_id, word, count(*) AS uses FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS n FROM uses GROUP BY word),
scored AS (
  SELECT business_id, word, uses, uses * ln(total / n) AS score
  FROM uses JOIN spread USING (word), (SELECT count(DISTINCT business_id) AS total FROM uses)
  WHERE n < total),
ranked AS (
  SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
         word, uses, score
  FROM scored)
SELECT * FROM ranked WHERE rank <= 10
