-- Per count request: notes of its shelf holding every query token in scope.
WITH $notes, $requests
SELECT r.query_id, count(d.path) AS matches
FROM req r LEFT JOIN doc d ON d.shelf = r.shelf AND len(r.q) > 0
  AND list_bool_and(list_transform(r.q, lambda t: CASE WHEN r.scope = 'title' THEN list_contains(d.tt, t) WHEN r.scope = 'content' THEN list_contains(d.tc, t) ELSE list_contains(d.tt, t) OR list_contains(d.tc, t) END))
WHERE r.kind = 'count'
GROUP BY r.query_id
