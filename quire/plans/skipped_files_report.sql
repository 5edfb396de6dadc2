-- Files indexing leaves out, with the first reason that applies.
SELECT * FROM (
  SELECT path,
    CASE WHEN NOT ends_with(regexp_extract(path, '[^/]*$', 0), '.md') THEN 'not_markdown'
         WHEN starts_with(regexp_extract(path, '[^/]*$', 0), '.') THEN 'hidden'
         WHEN try(decode(content)) IS NULL THEN 'unreadable' END AS reason,
    length
  FROM note_files
) WHERE reason IS NOT NULL
