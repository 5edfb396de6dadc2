-- Search and count requests with tokens that matched nothing, per shelf and word list.
WITH $notes, $requests,
hits AS (
  SELECT r.query_id, count(d.path) AS n
  FROM req r LEFT JOIN doc d ON d.shelf = r.shelf
    AND list_bool_and(list_transform(r.q, lambda t: CASE WHEN r.scope = 'title' THEN list_contains(d.tt, t) WHEN r.scope = 'content' THEN list_contains(d.tc, t) ELSE list_contains(d.tt, t) OR list_contains(d.tc, t) END))
  WHERE r.kind IN ('search', 'count') AND len(r.q) > 0
  GROUP BY r.query_id)
SELECT r.shelf, array_to_string(r.q, ' ') AS terms, count(*) AS misses, min(r.asked_at) AS first_asked
FROM req r JOIN hits h ON h.query_id = r.query_id
WHERE h.n = 0
GROUP BY r.shelf, array_to_string(r.q, ' ')
