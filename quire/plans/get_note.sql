-- Update/delete targets looked up by title among the files.
SELECT r.seq, r.path,
  CASE WHEN f.path IS NULL THEN 'not_found' WHEN try(decode(f.content)) IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
  try(decode(f.content)) AS content
FROM (SELECT seq, '/srv/notes/shelves/' || shelf || '/' || title || '.md' AS path
      FROM note_requests WHERE op IN ('update', 'delete')) r
LEFT JOIN note_files f ON f.path = r.path
