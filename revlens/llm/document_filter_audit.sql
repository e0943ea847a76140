WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT doc_id, part, {
        'A': len(words) < 200,
        'B': 100 * len(list_distinct(words)) < 50 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)
    } AS f
    FROM texts
), letters AS (
    SELECT doc_id, part, list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: f[x]) AS fails,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM (SELECT doc_id, part, MAP {'A': f.A, 'B': f.B, 'C': f.C, 'D': f.D, 'E': f.E} AS f FROM failed)
    LEFT JOIN labels USING (doc_id)
), sets AS (
    SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM letters GROUP BY ALL
), filters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS o
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT o, step, o[step] AS own, o[1:step - 1] AS before FROM orders, range(1, 6) r(step)
), counted AS (
    SELECT part, array_to_string(o, '') AS filter_order, step::INTEGER AS step, own,
           coalesce(sum(n) FILTER (NOT list_contains(fails, own) AND NOT list_has_any(fails, before)), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, before)), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (list_contains(fails, own) AND list_has_any(fails, before)), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails = [own]), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, before)), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, before)), 0)::BIGINT AS toxic_lost
    FROM sets, steps
    GROUP BY part, o, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
