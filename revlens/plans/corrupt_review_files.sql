-- Versions whose body is not a readable JSON array.
WITH latest AS (
    SELECT bucket, object_key, arg_max(file_id, (written_at, file_id)) AS file_id,
           max(written_at) AS written_at, count(*) AS n_versions
    FROM review_files GROUP BY bucket, object_key
), checked AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS problem
    FROM review_files
)
SELECT file_id, object_key, written_at, problem AS reason, file_id IN (SELECT file_id FROM latest) AS is_current
FROM checked WHERE problem IS NOT NULL
