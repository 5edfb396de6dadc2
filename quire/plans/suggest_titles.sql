-- Distinct titles of the shelf matching prefix || '%' (ASCII case folded), first k in byte order.
WITH $notes,
titles AS (SELECT DISTINCT shelf, title FROM notes WHERE title IS NOT NULL),
req AS (SELECT query_id, shelf, coalesce(query, '') AS p, coalesce(result_limit, 10) AS k FROM search_log WHERE kind = 'suggest'),
hits AS (
  SELECT r.query_id, t.title, r.k,
    row_number() OVER (PARTITION BY r.query_id ORDER BY t.title) AS place
  FROM req r JOIN titles t ON t.shelf = r.shelf
  WHERE translate(t.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE replace(translate(r.p, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), chr(1), chr(1) || chr(1)) || '%' ESCAPE chr(1)
)
SELECT query_id, title, place::INT AS place FROM hits WHERE place <= k
