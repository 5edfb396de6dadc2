-- Distinct removed paths and whether an indexed row has exactly that path.
SELECT p.path, EXISTS (SELECT 1 FROM indexed_notes i WHERE i.path = p.path) AS removed
FROM (SELECT DISTINCT path FROM file_changes WHERE kind = 'remove') p
