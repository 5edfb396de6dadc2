-- The first logged search answered alone, with the notes' text.
WITH $notes, $requests, $ranked
SELECT p.place, p.path, d.title, d.content, p.rank FROM paged p JOIN doc d ON d.path = p.path
WHERE p.query_id = (SELECT min(query_id) FROM search_log WHERE kind = 'search')
