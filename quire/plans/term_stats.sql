-- Per shelf and term: notes holding it anywhere, in titles, in contents; occurrences.
WITH $notes, $postings
SELECT shelf, term, count(DISTINCT path) AS df_any, count_if(col = 'title') AS df_title,
  count_if(col = 'content') AS df_content, sum(tf)::BIGINT AS cf
FROM postings GROUP BY shelf, term
