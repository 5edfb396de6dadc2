-- Notes whose content holds every query token; the request's scope is ignored.
WITH $notes, $requests
SELECT r.query_id, d.path
FROM req r JOIN doc d ON d.shelf = r.shelf
WHERE r.kind = 'search' AND len(r.q) > 0
  AND list_bool_and(list_transform(r.q, lambda t: list_contains(d.tc, t)))
