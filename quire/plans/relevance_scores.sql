-- BM25 rank of every (search request, note) pair matching all query tokens.
WITH $notes, $requests,
stats AS (SELECT shelf, count(*) AS n_notes, avg(len(tt) + len(tc)) AS avgdl FROM doc GROUP BY shelf),
qt AS (SELECT query_id, shelf, scope, unnest(q) AS t FROM req WHERE kind = 'search' AND len(q) > 0),
dt AS (SELECT DISTINCT shelf, scope, t FROM qt),
df AS (
  SELECT dt.shelf, dt.scope, dt.t, count(*) AS n
  FROM dt JOIN doc d ON d.shelf = dt.shelf
  WHERE CASE WHEN dt.scope = 'title' THEN list_contains(d.tt, dt.t)
             WHEN dt.scope = 'content' THEN list_contains(d.tc, dt.t)
             ELSE list_contains(d.tt, dt.t) OR list_contains(d.tc, dt.t) END
  GROUP BY ALL
),
matches AS (
  SELECT r.query_id, r.shelf, r.scope, d.path, len(d.tt) + len(d.tc) AS dl, d.tt, d.tc
  FROM req r JOIN doc d ON d.shelf = r.shelf
  WHERE r.kind = 'search' AND len(r.q) > 0
    AND list_bool_and(list_transform(r.q, lambda t: CASE WHEN r.scope = 'title' THEN list_contains(d.tt, t) WHEN r.scope = 'content' THEN list_contains(d.tc, t) ELSE list_contains(d.tt, t) OR list_contains(d.tc, t) END))
),
terms AS (
  SELECT m.query_id, m.path, m.dl, s.n_notes, s.avgdl, f.n,
    CASE WHEN m.scope = 'title' THEN len(list_filter(m.tt, lambda x: x = qt.t))
         WHEN m.scope = 'content' THEN len(list_filter(m.tc, lambda x: x = qt.t))
         ELSE len(list_filter(m.tt, lambda x: x = qt.t)) + len(list_filter(m.tc, lambda x: x = qt.t)) END AS tf
  FROM matches m
  JOIN qt ON qt.query_id = m.query_id
  JOIN stats s ON s.shelf = m.shelf
  JOIN df f ON f.shelf = m.shelf AND f.scope IS NOT DISTINCT FROM m.scope AND f.t = qt.t
)
SELECT query_id, path,
  -sum(CASE WHEN ln((n_notes - n + 0.5) / (n + 0.5)) <= 0 THEN 1e-6 ELSE ln((n_notes - n + 0.5) / (n + 0.5)) END
       * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS rank
FROM terms
GROUP BY query_id, path
