-- Reviews each version added and removed against the version it replaced.
WITH checked AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS problem
    FROM review_files
), chain AS (
    SELECT bucket, object_key, file_id, lag(file_id) OVER (PARTITION BY bucket, object_key ORDER BY written_at, file_id) AS prev_file_id
    FROM review_files
), texts AS (
    SELECT file_id, CAST(json_array_length(body) AS BIGINT) AS n,
           list_distinct(list_filter(list_transform(CAST(json(body) AS JSON[]), lambda e: json_extract_string(e, '$.review_text')), lambda t: t IS NOT NULL)) AS ts
    FROM checked WHERE problem IS NULL
)
SELECT c.file_id, c.prev_file_id, c.object_key, cur.n AS n_elements, prev.n AS prev_n_elements,
       CAST(len(list_filter(cur.ts, lambda t: NOT list_contains(prev.ts, t))) AS BIGINT) AS n_added,
       CAST(len(list_filter(prev.ts, lambda t: NOT list_contains(cur.ts, t))) AS BIGINT) AS n_removed
FROM chain c JOIN texts cur ON cur.file_id = c.file_id JOIN texts prev ON prev.file_id = c.prev_file_id
