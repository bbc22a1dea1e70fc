-- Element rows of the current version of every raw review file.
WITH latest AS (
    SELECT bucket, object_key, arg_max(file_id, (written_at, file_id)) AS file_id,
           max(written_at) AS written_at, count(*) AS n_versions
    FROM review_files GROUP BY bucket, object_key
), checked AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS problem
    FROM review_files
), rows AS (
    SELECT file_id, object_key, regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS review_seq,
           unnest(arr) AS el
    FROM (SELECT file_id, object_key, CAST(json(body) AS JSON[]) AS arr FROM checked WHERE problem IS NULL AND file_id IN (SELECT file_id FROM latest))
), elements AS (
    SELECT file_id, object_key, product_name, review_seq,
           json_extract_string(el, '$.star_rating') AS star_rating,
           json_extract_string(el, '$.review_text') AS review_text
    FROM rows
)
SELECT * FROM elements
