-- Shelf names checked: trimmed, non-empty, none of / \ : " * ? < > |.
SELECT seq,
  (t <> '' AND NOT regexp_matches(t, '[/\\:"*?<>|]')) AS valid,
  CASE WHEN t <> '' AND NOT regexp_matches(t, '[/\\:"*?<>|]') THEN t END AS clean_name,
  (nt <> '' AND NOT regexp_matches(nt, '[/\\:"*?<>|]')) AS new_valid,
  CASE WHEN nt <> '' AND NOT regexp_matches(nt, '[/\\:"*?<>|]') THEN nt END AS clean_new_name
FROM (
  SELECT seq, regexp_replace(name, '^$ws+|$ws+\z', '', 'g') AS t,
              regexp_replace(new_name, '^$ws+|$ws+\z', '', 'g') AS nt
  FROM shelf_requests)
