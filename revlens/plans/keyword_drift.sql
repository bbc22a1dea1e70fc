-- Top keywords that entered or left between the last two file versions.
WITH checked AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS problem
    FROM review_files
), chain AS (
    SELECT bucket, object_key, file_id,
           lag(file_id) OVER (PARTITION BY bucket, object_key ORDER BY written_at, file_id) AS prev_file_id,
           lead(file_id) OVER (PARTITION BY bucket, object_key ORDER BY written_at, file_id) IS NULL AS is_current
    FROM review_files
), pairs AS (
    SELECT bucket, object_key, file_id AS cur_id, prev_file_id AS prev_id FROM chain
    WHERE is_current AND prev_file_id IN (SELECT file_id FROM checked WHERE problem IS NULL)
      AND file_id IN (SELECT file_id FROM checked WHERE problem IS NULL)
), ids AS (SELECT bucket, object_key, cur_id AS file_id, 'cur' AS side FROM pairs UNION ALL SELECT bucket, object_key, prev_id, 'prev' FROM pairs),
rows AS (
    SELECT file_id, object_key, regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS review_seq,
           unnest(arr) AS el
    FROM (SELECT file_id, object_key, CAST(json(body) AS JSON[]) AS arr FROM checked WHERE problem IS NULL AND file_id IN (SELECT file_id FROM ids))
), elements AS (
    SELECT file_id, object_key, product_name, review_seq,
           json_extract_string(el, '$.star_rating') AS star_rating,
           json_extract_string(el, '$.review_text') AS review_text
    FROM rows
), labelled AS (
    SELECT *, CASE WHEN r > 3 THEN 'positive' WHEN r = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS r FROM elements)
), tokens AS (
    SELECT file_id, product_name, sentiment,
           unnest(list_filter(string_split(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '' AND NOT list_contains(['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'], w))) AS word
    FROM labelled
), counts AS (SELECT file_id, product_name, sentiment, word, count(*) AS word_count FROM tokens GROUP BY ALL), top AS (
    SELECT * FROM counts WHERE sentiment IN ('positive', 'negative')
    QUALIFY row_number() OVER (PARTITION BY file_id, sentiment ORDER BY word_count DESC, word) <= 10
)
SELECT bucket, object_key, product_name, sentiment, word, CASE WHEN min(side) = 'cur' THEN 'entered' ELSE 'left' END AS change
FROM top JOIN ids USING (file_id) GROUP BY bucket, object_key, product_name, sentiment, word HAVING count(DISTINCT side) = 1
