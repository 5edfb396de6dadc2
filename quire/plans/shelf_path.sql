-- Directory of each requested shelf name, taken as given.
SELECT seq, '/srv/notes/shelves/' || name AS root, '/srv/notes/shelves/' || new_name AS new_root FROM shelf_requests
