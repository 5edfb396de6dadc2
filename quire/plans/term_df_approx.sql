-- Per shelf and term: notes holding the term in title or content (exact).
WITH $notes
SELECT shelf, term, count(*) AS df_est
FROM (SELECT DISTINCT shelf, path, unnest(list_concat(tt, tc)) AS term FROM doc)
GROUP BY shelf, term
