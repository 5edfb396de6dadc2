-- One row per path: latest updated_at, greatest id, greatest content; defaults applied.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST, content DESC NULLS LAST) AS rn,
    min(created_at) OVER (PARTITION BY path) AS first_created
  FROM indexed_notes f)
SELECT path, shelf,
  coalesce(title, regexp_replace(CASE WHEN regexp_extract(f.path, '[^/]*$', 0) = '' THEN 'Untitled' WHEN regexp_matches(regexp_extract(f.path, '[^/]*$', 0), '^(?s:.+)\.[^.]*$') THEN regexp_extract(regexp_extract(f.path, '[^/]*$', 0), '^((?s:.+))\.[^.]*$', 1) ELSE regexp_extract(f.path, '[^/]*$', 0) END, '^$ws+|$ws+\z', '', 'g')) AS title,
  coalesce(content, '') AS content, id, first_created AS created_at, updated_at
FROM ranked f WHERE rn = 1
