-- Note count, token total and mean length per shelf.
WITH $notes
SELECT shelf, count(*) AS n, sum(len(tt) + len(tc))::BIGINT AS total_tokens,
  sum(len(tt) + len(tc)) / count(*) AS avgdl
FROM doc GROUP BY shelf
