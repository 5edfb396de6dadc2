-- Per shelf: rows, distinct paths, repeats, conflicting paths and null/blank counts.
WITH per_path AS (
  SELECT shelf, path, count(*) AS n,
    count(DISTINCT (path, shelf, id, title, content, created_at, updated_at)) AS variants,
    count_if(title IS NULL) AS null_title, count_if(content IS NULL) AS null_content,
    count_if(regexp_replace(title, '^$ws+|$ws+\z', '', 'g') = '') AS blank_title
  FROM indexed_notes GROUP BY shelf, path)
SELECT shelf, sum(n)::BIGINT AS rows, count(*) AS paths, (sum(n) - count(*))::BIGINT AS repeated_rows,
  count_if(variants > 1) AS conflicting_paths, sum(null_title)::BIGINT AS null_title,
  sum(null_content)::BIGINT AS null_content, sum(blank_title)::BIGINT AS blank_title
FROM per_path GROUP BY shelf
