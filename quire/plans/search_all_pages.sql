-- Every match of each search in rank order, in pages of ten.
WITH $notes, $requests, $ranked
SELECT query_id, path, place::INT AS place, ((place - 1) // 10 + 1)::INT AS page, rank FROM placed
