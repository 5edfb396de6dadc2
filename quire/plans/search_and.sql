-- Notes of the request's shelf holding every query token in the scoped columns.
WITH $notes, $requests
SELECT r.query_id, d.path
FROM req r JOIN doc d ON d.shelf = r.shelf
WHERE r.kind = 'search' AND len(r.q) > 0
  AND list_bool_and(list_transform(r.q, lambda t: CASE WHEN r.scope = 'title' THEN list_contains(d.tt, t) WHEN r.scope = 'content' THEN list_contains(d.tc, t) ELSE list_contains(d.tt, t) OR list_contains(d.tc, t) END))
