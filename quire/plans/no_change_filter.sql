-- Content updates that would change their target file.
SELECT r.seq, NOT coalesce(f.path IS NOT NULL AND try(decode(f.content)) IS NOT NULL AND decode(f.content) = r.content, false) AS changed
FROM (SELECT seq, content, '/srv/notes/shelves/' || shelf || '/' || title || '.md' AS path
      FROM note_requests WHERE op = 'update' AND content IS NOT NULL) r
LEFT JOIN note_files f ON f.path = r.path
