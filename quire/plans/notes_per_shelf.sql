-- Note count, characters of content, empty notes and latest update per shelf.
WITH $notes
SELECT shelf, count(*) AS notes, sum(length(content))::BIGINT AS content_chars,
  count_if(content = '') AS empty_notes, max(updated_at) AS last_updated
FROM notes GROUP BY shelf
