-- Markdown-named files whose bytes are not valid UTF-8.
SELECT path, length, regexp_extract(path, '^/srv/notes/shelves/([^/]+)/', 1) AS shelf
FROM note_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$', 0), '^[^.](?s:.*)\.md$') AND try(decode(content)) IS NULL
