-- Per shelf: terms held by at least a tenth of its notes, with their document count.
WITH $notes,
df AS (SELECT shelf, term, count(*) AS df_est
       FROM (SELECT DISTINCT shelf, path, unnest(list_concat(tt, tc)) AS term FROM doc) GROUP BY shelf, term),
n AS (SELECT shelf, count(*) AS n FROM doc GROUP BY shelf)
SELECT df.shelf, df.term, df.df_est FROM df JOIN n USING (shelf) WHERE df.df_est >= 0.10 * n.n
