-- Path of the normalised title in its shelf.
SELECT seq, '/srv/notes/shelves/' || shelf || '/' ||
  CASE WHEN regexp_replace(title, '^$ws+|$ws+\z', '', 'g') = '' THEN 'Untitled'
       ELSE regexp_replace(title, '^$ws+|$ws+\z', '', 'g') END || '.md' AS path
FROM note_requests
