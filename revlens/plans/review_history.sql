-- Unbroken series of readable file versions that hold a review text.
WITH versions AS (
    SELECT *, row_number() OVER v AS nth, lead(written_at) OVER v AS replaced_at
    FROM review_files WHERE coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
    WINDOW v AS (PARTITION BY bucket, object_key ORDER BY written_at, file_id)
), texts AS (
    SELECT DISTINCT file_id, json_extract_string(el, '$.review_text') AS review_text
    FROM (SELECT file_id, unnest(CAST(json(body) AS JSON[])) AS el FROM versions)
), held AS (
    SELECT *, nth - row_number() OVER (PARTITION BY bucket, object_key, review_text ORDER BY nth) AS series
    FROM versions JOIN texts USING (file_id) WHERE review_text IS NOT NULL
)
SELECT bucket, object_key, review_text, arg_min(file_id, nth) AS from_file_id, min(written_at) AS valid_from,
       CASE WHEN bool_or(replaced_at IS NULL) THEN NULL ELSE max(replaced_at) END AS valid_to
FROM held GROUP BY bucket, object_key, review_text, series
