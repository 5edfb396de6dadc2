-- Folded token list of each note's title and content.
WITH $notes
SELECT path, 'title' AS col, tt AS tokens, len(tt)::INT AS n_tokens FROM doc
UNION ALL
SELECT path, 'content', tc, len(tc)::INT FROM doc
