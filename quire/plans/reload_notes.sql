-- Every indexed note looked up among the files.
WITH $notes
SELECT n.path, regexp_replace(CASE WHEN regexp_extract(n.path, '[^/]*$', 0) = '' THEN 'Untitled' WHEN regexp_matches(regexp_extract(n.path, '[^/]*$', 0), '^(?s:.+)\.[^.]*$') THEN regexp_extract(regexp_extract(n.path, '[^/]*$', 0), '^((?s:.+))\.[^.]*$', 1) ELSE regexp_extract(n.path, '[^/]*$', 0) END, '^$ws+|$ws+\z', '', 'g') AS title,
  try(decode(f.content)) AS content,
  CASE WHEN f.path IS NULL THEN 'not_found' WHEN try(decode(f.content)) IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
  CASE WHEN try(decode(f.content)) IS NULL THEN NULL ELSE try(decode(f.content)) IS DISTINCT FROM n.content END AS changed
FROM notes n LEFT JOIN note_files f ON f.path = n.path
