-- Current version of every raw review file.
WITH latest AS (
    SELECT bucket, object_key, arg_max(file_id, (written_at, file_id)) AS file_id,
           max(written_at) AS written_at, count(*) AS n_versions
    FROM review_files GROUP BY bucket, object_key
)
SELECT bucket, object_key, file_id, written_at, n_versions FROM latest
