-- Postings: one row per (path, column, term) with frequency and positions.
WITH $notes, $postings
SELECT shelf, path, col, term, tf, positions FROM postings
