-- Every shelf directory name as stored.
SELECT name FROM shelf_dirs
