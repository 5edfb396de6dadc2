-- Files directly inside a shelf root whose name ends in '.md'.
SELECT s.name AS shelf, f.path, regexp_replace(CASE WHEN regexp_extract(f.path, '[^/]*$', 0) = '' THEN 'Untitled' WHEN regexp_matches(regexp_extract(f.path, '[^/]*$', 0), '^(?s:.+)\.[^.]*$') THEN regexp_extract(regexp_extract(f.path, '[^/]*$', 0), '^((?s:.+))\.[^.]*$', 1) ELSE regexp_extract(f.path, '[^/]*$', 0) END, '^$ws+|$ws+\z', '', 'g') AS title,
  try(decode(f.content)) AS content,
  CASE WHEN try(decode(f.content)) IS NULL THEN 'unreadable' ELSE 'ok' END AS status
FROM note_files f JOIN shelf_dirs s
  ON f.path = s.root || '/' || regexp_extract(f.path, '[^/]*$', 0)
WHERE ends_with(regexp_extract(f.path, '[^/]*$', 0), '.md')
