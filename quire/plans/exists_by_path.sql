-- Every listed path and whether an indexed row has exactly that path.
SELECT f.path, EXISTS (SELECT 1 FROM indexed_notes i WHERE i.path = f.path) AS indexed FROM note_files f
