-- Titles trimmed of Unicode white space, 'Untitled' when blank.
SELECT seq,
  CASE WHEN regexp_replace(title, '^$ws+|$ws+\z', '', 'g') = '' THEN 'Untitled'
       ELSE regexp_replace(title, '^$ws+|$ws+\z', '', 'g') END AS title_norm,
  CASE WHEN new_title IS NULL THEN NULL
       WHEN regexp_replace(new_title, '^$ws+|$ws+\z', '', 'g') = '' THEN 'Untitled'
       ELSE regexp_replace(new_title, '^$ws+|$ws+\z', '', 'g') END AS new_title_norm
FROM note_requests
