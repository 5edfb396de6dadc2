-- Indexed note, if any, for every distinct event path.
WITH $notes
SELECT p.path, n.path IS NOT NULL AS found, n.title, n.content
FROM (SELECT DISTINCT path FROM file_changes) p LEFT JOIN notes n ON n.path = p.path
