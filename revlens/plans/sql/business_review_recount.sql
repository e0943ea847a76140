-- Stored counters against reviews present.
SELECT s.business_id, s.review_count, CAST(coalesce(c.n, 0) AS BIGINT) AS counted_reviews,
       CAST(coalesce(c.n, 0) - s.review_count AS BIGINT) AS gap
FROM (SELECT DISTINCT business_id, review_count FROM businesses) s
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews
           WHERE review_id IS NOT NULL GROUP BY 1) c ON s.business_id = c.business_id
