-- Product of every raw review file from its key.
SELECT file_id, object_key, regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name FROM review_files
