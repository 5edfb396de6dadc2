-- Events of kind create, modify or remove, one row per seq.
SELECT DISTINCT seq, path, kind, ts, content IS NOT NULL AS has_content
FROM file_changes WHERE kind IN ('create', 'modify', 'remove')
