-- Titles of each search's returned notes with query tokens marked (null when snippets are off).
WITH $notes, $requests, $ranked
SELECT p.query_id, p.path,
  CASE WHEN r.include_snippets = false THEN NULL
       WHEN d.title IS NULL THEN NULL
       ELSE array_to_string(list_transform(
              regexp_extract_all(d.title, '[\p{L}\p{N}\p{Co}]+|[^\p{L}\p{N}\p{Co}]+'),
              lambda piece: CASE WHEN regexp_full_match(piece, '[\p{L}\p{N}\p{Co}]+')
                                   AND list_contains(r.q, translate(lower(piece), '$accented', '$bases'))
                              THEN '<mark>' || piece || '</mark>' ELSE piece END), '') END AS title_snippet
FROM paged p JOIN req r ON r.query_id = p.query_id JOIN doc d ON d.path = p.path
