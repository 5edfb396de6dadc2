-- Token lengths per note.
WITH $notes
SELECT path, shelf, len(tt)::INT AS dl_title, len(tc)::INT AS dl_content, (len(tt) + len(tc))::INT AS dl FROM doc
