-- Logged searches answered from the index: same rows as search_batch.
WITH $notes, $requests, $ranked
SELECT p.query_id, p.place, p.path, d.title, p.rank FROM paged p JOIN doc d ON d.path = p.path
