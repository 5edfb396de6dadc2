-- Title of every listed file: stem without its last extension, 'Untitled' if empty, then trimmed.
SELECT path, regexp_replace(CASE WHEN regexp_extract(path, '[^/]*$', 0) = '' THEN 'Untitled' WHEN regexp_matches(regexp_extract(path, '[^/]*$', 0), '^(?s:.+)\.[^.]*$') THEN regexp_extract(regexp_extract(path, '[^/]*$', 0), '^((?s:.+))\.[^.]*$', 1) ELSE regexp_extract(path, '[^/]*$', 0) END, '^$ws+|$ws+\z', '', 'g') AS title FROM note_files
