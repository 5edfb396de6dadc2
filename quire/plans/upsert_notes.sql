-- Note files replace indexed rows by path (as_of 2026-07-01); other indexed rows stay.
WITH $notes, $note_files
SELECT path, shelf, title, content, created_at, updated_at FROM notes WHERE path NOT IN (SELECT path FROM nfiles)
UNION ALL
SELECT path, shelf, title, content, TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00' FROM nfiles
