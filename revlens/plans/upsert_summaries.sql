-- Final summary store when versions are applied in write order.
WITH checked AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS problem
    FROM review_files
), standing AS (
    SELECT bucket, regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name, arg_max(file_id, (written_at, file_id)) AS file_id, max(written_at) AS written_at
    FROM checked WHERE problem IS NULL AND json_array_length(body) > 0 GROUP BY ALL
), ids AS (SELECT file_id FROM standing), rows AS (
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
), counts AS (SELECT file_id, product_name, sentiment, word, count(*) AS word_count FROM tokens GROUP BY ALL), lists AS (
    SELECT file_id,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'positive') AS pos,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'negative') AS neg,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'neutral') AS neu
    FROM counts WHERE word_count <= 10 GROUP BY file_id
)
SELECT s.bucket, s.product_name, s.file_id, s.written_at, coalesce(pos, []::VARCHAR[]) AS positive_keywords,
       coalesce(neg, []::VARCHAR[]) AS negative_keywords, coalesce(neu, []::VARCHAR[]) AS neutral_keywords
FROM standing s LEFT JOIN lists USING (file_id)
