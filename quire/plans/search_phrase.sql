-- Notes holding the query tokens adjacent and in order within one scoped column.
WITH $notes, $requests
SELECT r.query_id, d.path
FROM req r JOIN doc d ON d.shelf = r.shelf
WHERE r.kind = 'search' AND len(r.q) > 0
  AND ((coalesce(r.scope, 'title') = 'title'
        AND contains(' ' || array_to_string(d.tt, ' ') || ' ', ' ' || array_to_string(r.q, ' ') || ' '))
    OR (coalesce(r.scope, 'content') = 'content'
        AND contains(' ' || array_to_string(d.tc, ' ') || ' ', ' ' || array_to_string(r.q, ' ') || ' ')))
